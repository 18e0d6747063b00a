"""Per-revision flags and text expressions used by the features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from editsurge.functions.time import utc_year

# Titles removed from article revisions: exact matches, plus any title containing the marker.
JUNK_TITLES = ["Sandbox", "Undefined/junk", "Wiki"]
JUNK_TITLE_MARKER = "/sandbox"

# Tag substrings that mark mobile edits and reverts.
MOBILE_TAG = "mobile edit"
MOBILE_WEB_TAG = "mobile web edit"
REVERT_TAGS = ["mw-undo", "mw-rollback", "mw-manual-revert"]

# User group that marks a temporary (not permanent) account in the change feeds.
TEMPORARY_GROUP = "temp"


def is_junk_title(title: Column) -> Column:
    """True for junk and sandbox titles; null titles are not junk."""
    return F.coalesce(title.contains(JUNK_TITLE_MARKER) | title.isin(JUNK_TITLES), F.lit(False))


def flag(col: Column) -> Column:
    """A nullable boolean with null read as false."""
    return F.coalesce(col.cast("boolean"), F.lit(False))


def tags_text_contains(tags: Column, needle: str) -> Column:
    """Substring test on comma-joined tag text; null text gives false."""
    return F.coalesce(tags.contains(needle), F.lit(False))


def tags_array_contains(tags: Column, needles: list[str] | str) -> Column:
    """Some element of a tag array contains one of the substrings; null or empty gives false."""
    if isinstance(needles, str):
        needles = [needles]

    def hit(t: Column) -> Column:
        cond = None
        for n in needles:
            c = t.contains(n)
            cond = c if cond is None else (cond | c)
        return F.coalesce(cond, F.lit(False))

    return F.coalesce(F.exists(tags, hit), F.lit(False))


def permanent_from_groups(groups: Column) -> Column:
    """Live path: the user's groups do not include the temporary group; null groups give false."""
    return F.coalesce(~F.array_contains(groups, TEMPORARY_GROUP), F.lit(False))


def year_in_title(title: Column, ts: Column, year: int | None = None) -> Column:
    """The title contains the year (of the row's UTC hour, or a fixed one) as a substring."""
    y = F.lit(str(year)) if year is not None else utc_year(ts).cast("string")
    return F.coalesce(title.contains(y), F.lit(False))


def history_url(base: str, title: Column) -> Column:
    """Page-history link, unescaped."""
    return F.concat(F.lit(f"{base}/w/index.php?title="), title, F.lit("&action=history&offset=&limit=500"))


def article_url(base: str, title: Column) -> Column:
    """Article link, unescaped."""
    return F.concat(F.lit(f"{base}/wiki/"), title)
