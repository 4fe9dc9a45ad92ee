"""Text cleaning expressions: e-mail keys, phone digits and content-title matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 Unicode white-space code points that Python's str.strip() removes: the ASCII
# controls TAB..CR and FS..US, space, NEL, no-break space, ogham space mark, the
# en-quad..hair-space block, line and paragraph separators, narrow no-break space,
# medium mathematical space and the ideographic space.
WHITESPACE_CHARS = (
    "\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(c: Column | str) -> Column:
    """Remove every leading and trailing Unicode white-space character."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE_CHARS))


def normalize_email(c: Column | str) -> Column:
    """Trim Unicode white space then lower-case; '' stays '' and NULL stays NULL."""
    return F.lower(strip_whitespace(c))


def has_domain(email: Column, domain: str) -> Column:
    """True when a cleaned e-mail ends with '@domain'; NULL e-mails give false.

    Sub-domains do not match: 'a@ops.example' is not in domain 'example'.
    """
    return F.coalesce(email.endswith("@" + domain.lower()), F.lit(False))


def content_matches(title: Column | str, word: str) -> Column:
    """Lower-cased title contains ``word`` anywhere ('Presentation' contains 'pre')."""
    col = F.col(title) if isinstance(title, str) else title
    return F.lower(col).contains(word)


def phone_digits(c: Column | str) -> Column:
    """Digits of a phone number, with a leading country code '62' written as '0'."""
    digits = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"[^0-9]", "")
    return F.regexp_replace(digits, "^62", "0")


def completion_status(flag: Column | str) -> Column:
    """'Finished' when the flag is 1; anything else, NULL included, is 'In Progress'."""
    col = F.col(flag) if isinstance(flag, str) else flag
    return F.when(col == 1, F.lit("Finished")).otherwise(F.lit("In Progress"))
