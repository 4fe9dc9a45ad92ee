"""Jobs over a folder of source tables, with their reference SQL."""
