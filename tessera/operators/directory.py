"""The people directory: rosters, name linkage, corrections and its graph.

A directory row links a person (``name``, role ``description``, profile
``url``) to a research area and/or a committee.  The graph view has person
nodes (side 0) and group nodes (side 1: a research area or a committee) with
one edge per distinct person-group link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import differs, strip_role_markers
from tessera.operators.frames import current_decisions, first_non_null, pick_row
from tessera.operators.linkage import fuzzy_matches

DEFAULT_COMMITTEE = "Executive Committee"
GROUP_COLUMNS = ["research_area", "committee_title"]


def roster_members(sections: DataFrame, default_title: str = DEFAULT_COMMITTEE) -> DataFrame:
    """One row per committee member from titled roster paragraphs.

    The body is split on commas; each piece is stripped and loses its chair
    and ex-officio markers, then is split on CRLF.  Parts shorter than two
    characters or mentioning a chair (any case) are dropped.  Parts are not
    stripped again, so 'Ann Oak (Chair)' yields 'Ann Oak '.
    """
    pieces = sections.select(
        "page_id", "position", "committee_title",
        F.posexplode(F.split(F.col("body"), ",", -1)).alias("piece", "text"))
    parts = pieces.select(
        "page_id", "position", "piece", "committee_title",
        F.posexplode(F.split(strip_role_markers("text"), "\r\n", -1)).alias("part", "member"))
    keep = (F.length("member") >= 2) & ~F.lower(F.col("member")).contains("chair")
    return parts.where(keep).select(
        "page_id", "position", F.col("piece").cast("long"), F.col("part").cast("long"),
        F.when(F.col("committee_title") == "", F.lit(default_title))
        .otherwise(F.col("committee_title")).alias("committee_title"),
        F.col("member").alias("committee_member"))


def link_roster(matches: DataFrame, roster: DataFrame) -> DataFrame:
    """Attach name matches to roster rows; unmatched members keep their own name."""
    joined = matches.join(roster, "committee_member", "full")
    return joined.select(F.coalesce("name", "committee_member").alias("name"),
                         "committee_member", "score", "committee_title")


def match_roster(people: DataFrame, roster: DataFrame, threshold: int = 90) -> DataFrame:
    """Fuzzy matches between people's names and roster members, joined to the roster."""
    matches = fuzzy_matches(people, "name", roster, "committee_member", threshold)
    return link_roster(matches, roster.select("committee_member", "committee_title"))


def join_people(people: DataFrame, linked: DataFrame) -> DataFrame:
    """Full outer join of people and linked roster rows on the exact name."""
    return people.join(linked, "name", "full")


def person_nodes(directory: DataFrame, order_col: str = "row_id") -> DataFrame:
    """One node per distinct name with its first non-null role and URL."""
    return (directory.where(F.col("name").isNotNull()).groupBy("name")
            .agg(first_non_null("description", order_col).alias("description"),
                 first_non_null("url", order_col).alias("url"))
            .select(F.col("name").alias("id"), F.col("name").alias("label"),
                    F.lit(0).cast("long").alias("bipartite"), "description", "url"))


def group_memberships(directory: DataFrame) -> DataFrame:
    """(value, variable) rows for each non-null research area and committee."""
    return directory.unpivot(
        [c for c in directory.columns if c not in GROUP_COLUMNS], GROUP_COLUMNS,
        "variable", "value").where(F.col("value").isNotNull())


def group_nodes(directory: DataFrame, order_col: str = "row_id") -> DataFrame:
    """One node per distinct (value, variable) with first non-null area fields."""
    return (group_memberships(directory).groupBy("value", "variable")
            .agg(first_non_null("research_description", order_col).alias("research_description"),
                 first_non_null("research_url", order_col).alias("research_url"))
            .select(F.col("value").alias("id"), "variable", F.col("value").alias("label"),
                    F.lit(1).cast("long").alias("bipartite"), "research_description",
                    "research_url"))


def affiliation_links(directory: DataFrame) -> DataFrame:
    """Distinct (person, group) links; null names and groups are left out."""
    return (group_memberships(directory.where(F.col("name").isNotNull()))
            .select(F.col("name").alias("source"), F.col("value").alias("target"))
            .distinct())


def assemble_graph(persons: DataFrame, groups: DataFrame) -> DataFrame:
    """Merge person and group nodes on id; group writes come after person
    writes, in (value, variable) order, and overwrite what they carry."""
    last_group = pick_row(groups, ["id"], F.col("variable"), latest=True,
                          columns=["bipartite", "variable", "research_description",
                                   "research_url"])
    p = persons.select("id", F.col("bipartite").alias("p_bipartite"), "description", "url")
    merged = p.join(last_group, "id", "full")
    return merged.select(
        "id", F.coalesce("bipartite", "p_bipartite").alias("bipartite"), "description", "url",
        "variable", "research_description", "research_url")


def correct_directory(directory: DataFrame, decisions: DataFrame, *,
                      names: bool = True, areas: bool = True) -> DataFrame:
    """Apply each row's newest correction.

    On a row whose name and committee member differ (nulls counting as
    different) a non-null corrected name replaces both; a non-null
    additional-areas text is appended to the research area after ', '
    (alone when the area is null).  Only the decided row changes.
    """
    current = current_decisions(decisions, ["row_id"]).select(
        "row_id", "corrected_name", "additional_areas")
    joined = directory.join(current, "row_id", "left")
    fix_name = F.lit(False)
    if names:
        fix_name = differs("name", "committee_member") & F.col("corrected_name").isNotNull()
    out = joined.withColumn("corrected", fix_name)
    if names:
        out = out.withColumns({
            "name": F.when(fix_name, F.col("corrected_name")).otherwise(F.col("name")),
            "committee_member": F.when(fix_name, F.col("corrected_name"))
            .otherwise(F.col("committee_member"))})
    if areas:
        extra = F.col("additional_areas")
        out = out.withColumn("research_area", F.when(
            extra.isNotNull(), F.concat_ws(", ", F.col("research_area"), extra))
            .otherwise(F.col("research_area")))
    return out.drop("corrected_name", "additional_areas")


