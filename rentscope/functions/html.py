"""Locating the embedded JSON payload in a result page."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any text up to the next "</script>".  Runs of other characters are taken whole, which is many
# times faster than trying for the end of the script at each character.
SCRIPT_TEXT = r"[^<]*(?:<(?!/script\s*>)[^<]*)*+"

# HTML comments, including one left open until the end of the page.  Scripts are
# matched whole and put back, so that a "<!--" in their text starts no comment.
COMMENT = r"(?i)(<script\b[^>]*>" + SCRIPT_TEXT + r"</script\s*>)|<!--[^-]*(?:-(?!->)[^-]*)*+(?:-->|\z)"


def payload_pattern(script_id: str) -> str:
    """Pattern of the first <script> whose ``id`` attribute is exactly ``script_id``,
    with either quote style, any attribute order and line breaks inside the tag.
    ``data-id`` and other attributes ending in ``id`` do not count.  Its group is the
    script's text behind the ">" of the tag, and so never empty."""
    sid = script_id.replace("\\", "\\\\")
    return (
        r"(?i)<script(?=[^>]*?\sid\s*=\s*(?-i:\"" + sid + r"\"|'" + sid + r"'))"
        r"[^>]*(>" + SCRIPT_TEXT + r")</script\s*>"
    )


def strip_comments(html: Column) -> Column:
    return F.when(F.contains(html, F.lit("<!--")), F.regexp_replace(html, COMMENT, "$1")).otherwise(html)


def script_text(html: Column, script_id: str) -> Column:
    """The text of the script with that id outside comments; null if there is none."""
    found = F.regexp_extract(strip_comments(html), payload_pattern(script_id), 1)
    return F.substr(F.nullif(found, F.lit("")), F.lit(2))
