"""Hand-derived cases for the null rules and the cleaning rules, on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.functions.literal import literal_cell, read_literal
from tessera.operators import language as L
from tessera.operators.directory import roster_members
from tessera.operators.frames import first_non_null, global_position, mismatched


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i long, v {kind}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_null_counts_as_different(spark):
    rows = [(1, "a", "a"), (2, "a", "b"), (3, "a", None), (4, None, None), (5, "a", "a ")]
    df = spark.createDataFrame(rows, "row_id long, x string, y string")
    assert sorted(r.row_id for r in mismatched(df, "x", "y").collect()) == [2, 3, 4, 5]


def test_first_non_null_is_chosen_column_by_column(spark):
    rows = [(3, "k", None, "u3"), (1, "k", None, None), (2, "k", "d2", "u2"), (4, "k", "d4", None)]
    df = spark.createDataFrame(rows, "row_id long, key string, d string, u string")
    got = df.groupBy("key").agg(first_non_null("d").alias("d"), first_non_null("u").alias("u"))
    assert [tuple(r) for r in got.collect()] == [("k", "d2", "u2")]


def test_language_rules_in_order(spark):
    rows = [  # natural, detected, final, expected final
        ("de", "en", None, "en"),          # accepted code wins
        ("de", "de", None, "de"),          # natural equals detected
        ("zh", "zh-tw", None, "zh-tw"),    # Chinese variant
        ("fr-ca", "fr", None, "fr"),       # both French
        ("xh, zu", "st", None, "st"),      # packed list (st is also accepted)
        ("xh, zu", "xh", None, "xh"),      # packed list
        ("de", "nl", None, None),          # no rule
        ("de", "nl", "nl", "nl"),          # settled values stay
        (None, "de", None, None),          # null natural never equals
    ]
    df = spark.createDataFrame([(i, *r[:3]) for i, r in enumerate(rows)],
                               "i long, natural_language string, detected_language string, "
                               "finalized_language string")
    got = [r.finalized_language for r in L.finalize_language(df).orderBy("i").collect()]
    assert got == [r[3] for r in rows]


def test_sentinel_nulls_only_the_cell(spark):
    df = spark.createDataFrame([("None", "en", float("nan"), True)],
                               "natural_language string, detected_language string, "
                               "detected_language_confidence double, keep_resource boolean")
    row = L.sentinel_to_null(df).collect()[0]
    assert (row.natural_language, row.detected_language, row.detected_language_confidence,
            row.keep_resource) == (None, "en", None, True)


def test_query_cleaning_and_time_parsing(spark):
    queries = ['q=%22Digital%22%3Ahumanities&page=3', 'q="a"', 'Q%3a&PAGE=2', None]
    assert one_column(spark, queries, T.clean_search_query) == [
        "q=Digital:humanities", "q=a", "Q%3a&PAGE=2", None]
    times = ["2023-01-02", "2023-01-02 10:11:12", "not a date", None, "2023-13-01"]
    assert one_column(spark, times, T.parse_query_time) == [
        dt.datetime(2023, 1, 2), dt.datetime(2023, 1, 2, 10, 11, 12), None,
        dt.datetime(2022, 10, 10), None]


def test_role_markers_and_unicode_strip(spark):
    names = ["Bo Elm (ex officio)", " Ann Oak (Chair) ", "(Chair Cy Fir", None, "x ex officio)"]
    assert one_column(spark, names, T.strip_role_markers) == [
        "Bo Elm ", "Ann Oak ", " Cy Fir", None, "x "]


def test_roster_members_drop_chairs_and_fragments(spark):
    body = "Ann Oak (Chair), Bo Elm\r\nCy Fir, Vice chair, x, Di Ash (ex officio)"
    sections = spark.createDataFrame([(1, 0, "", body)],
                                     "page_id long, position long, committee_title string, body string")
    got = [(r.piece, r.part, r.committee_title, r.committee_member)
           for r in roster_members(sections).orderBy("piece", "part").collect()]
    assert got == [(0, 0, "Executive Committee", "Ann Oak "),
                   (1, 0, "Executive Committee", "Bo Elm"),
                   (1, 1, "Executive Committee", "Cy Fir"),
                   (4, 0, "Executive Committee", "Di Ash ")]


def test_labels_blanks_and_menu_choices(spark):
    arrays = [[], ["en"], ["de", "es"]]
    assert one_column(spark, arrays, T.list_to_label, "array<string>") == ["", "en", "'de', 'es'"]
    assert one_column(spark, ["", " ", "  ", "sg ", None], T.blank_to_null) == [
        None, None, "  ", "sg ", None]
    assert one_column(spark, ["1", "3", " 2", "4", "", None], T.choice_to_category) == [
        "well suited for categorical", "too many for categorical", None, None, None, None]


def test_python_literal_cells():
    assert read_literal("['a', None]") == ("list", '["a",null]')
    assert read_literal("(1, 2)") == ("tuple", "[1,2]")
    assert read_literal("{1: 'é'}") == ("dict", '{"1":"é"}')
    assert read_literal("12") == ("int", "12")
    assert read_literal("None") == ("none", "null")
    for text in ["007", "1990-2000", "19uu", "Monthly", "sg ", "", " "]:
        assert read_literal(text) == ("text", '"' + text + '"')


def test_cells_typed_by_columns_equal_python(spark):
    cells = ["12", "0", "007", "-5", "9" * 18, "9" * 30, "None", "None ", "Nonetheless", "True", "Truely", "true", "x'y'",
             "b'x'", "u'é'", "f'x'", 'say "hi" \\ there', "é\tñ", "Zeile\n", "", " ", "  ", " 12", "\n12", "#x\n12", "1e999",
             "[1e999]", "nan", "set()", "漢字", "'a' 'b'", "(1,)", "12\n", "１２", "1_000", "𝐓rue", None]
    got = one_column(spark, cells, lambda c: literal_cell("v"))
    assert [tuple(r) if r else (None, None) for r in got] == [read_literal(c) for c in cells]


def test_repair_uses_the_raw_pattern(spark):
    rows = [(1, "o/a", 'q="Humanities"', "Digital Humanities"),
            (2, "o/a", "q=other", "Digital Humanities"),
            (3, "o/a", "q=x", "Other"),
            (4, "o/b", 'q="Humanities"', "Other")]
    df = L.with_cleaned_query(spark.createDataFrame(
        rows, "row_id long, full_name string, search_query string, search_term_source string"))
    got = {r.row_id: (r.cleaned_search_query, r.repaired)
           for r in L.repair_queries(df, "full_name").collect()}
    assert got == {1: ("q=other", True), 2: ("q=other", True), 3: ("q=other", True),
                   4: ("q=Humanities", False)}


def test_positions_have_no_gaps_or_repeats(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 20).alias("extra"))
    placed = global_position(rows, "k", partitions=7)
    got = placed.agg(F.count_distinct("position"), F.min("position"), F.max("position"), F.min("total")).first()
    assert tuple(got) == (300_000, 0, 299_999, 300_000)
    out_of_order = placed.alias("a").join(placed.alias("b"), F.expr("a.position + 1 = b.position")).where("a.k >= b.k")
    assert out_of_order.count() == 0


def test_consolidation_keeps_a_real_language_behind_the_text_none(spark):
    schema = ("row_id long, search_query string, search_query_time string, search_term string, search_term_source string, "
              "full_name string, description string, size long, natural_language string, detected_language string, "
              "detected_language_confidence double, finalized_language string, keep_resource boolean")
    rows = [(k, f"q={k}", "2023-01-01", "t", "s", "a/b", "text", 1, None, None, None, language, None)
            for k, language in enumerate(["None", "de", None])]
    got = L.consolidate_search_results(spark.createDataFrame(rows, schema), "full_name", "description").collect()
    assert [r.finalized_language for r in got] == ["de"] * 3


def test_detection_leaves_other_columns_alone(spark):
    rows = spark.createDataFrame([("the house is on the hill", "kept", "kept too")],
                                 "description string, __text string, note string")
    got = L.detect_languages(rows, "description").first()
    assert (got["detected_language"], got["__text"], got["note"]) == ("en", "kept", "kept too")
