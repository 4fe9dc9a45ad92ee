"""DataFrame-to-DataFrame operators of the programme analytics."""
