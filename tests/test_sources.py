"""Sources and sinks: HTML extraction, CSV round trip, GEXF documents."""

from __future__ import annotations

import glob
import json
import os
import tempfile
import xml.etree.ElementTree as ET

from tessera.functions.literal import read_literal
from tessera.sources.csv import read_csv, write_csv

# Made-up pages for the test, including a malformed tag, a missing link and a
# page with no roster container.
LISTING = """<ul>
<li class="taxonomy-term"><a class="taxonomy-term__link" href="/areas/data">Data &amp; Society</a>
<div class="taxonomy-term__description">How data shapes <em>lives</em>.</div></li>
<li class="taxonomy-term other"><a class="taxonomy-term__link" href="/areas/hci">HCI</a></li>
<li class="taxonomy-term"><span>No link here</span><div class="taxonomy-term__description">Orphan</div></li>
</ul>"""
PEOPLE = """<ul><li class="personnel-list__person-item">
<a class="personnel-list__person-link" href="/people/ann-oak"><div class="personnel-list__person-name">Ann Oak</div></a>
<div class="personnel-list__person-role">Professor</div></li>
<li class="personnel-list__person-item"><div class="personnel-list__person-name">Bo Lin<br></div></li></ul>"""
ROSTER = """<div class="text-plus-image text-plus-image__noimage">
<p><strong>Awards Committee</strong><br>Ann Oak (Chair), Bo Lin</p>
<p>Untitled paragraph</p></div>"""


def pages(spark):
    rows = [(1, "https://example.org/areas", LISTING), (2, "https://example.org/people", PEOPLE),
            (3, "https://example.org/roster", ROSTER), (4, "https://example.org/empty", None)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_csv_round_trip(spark):
    # made-up cells: commas, doubled quotes, newlines, edge spaces, Unicode
    rows = [(1, 'a, "quoted" value', " lead and trail "), (2, "line one\r\nline two", "Zoë ✓"),
            (3, None, "None"), (4, "#N/A", "plain")]
    df = spark.createDataFrame(rows, "id long, x string, y string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(df, path)
    back = {tuple(r) for r in read_csv(spark, path, df.schema, null_tokens=[""]).collect()}
    assert back == set(rows)
    nulled = {tuple(r) for r in read_csv(spark, path, df.schema).collect()}
    assert (3, None, None) in nulled and (4, None, "plain") in nulled


def test_cells_that_json_cannot_hold_stay_text():
    for cell in ("...", "[...]", "{1, 2}", "b'x'", "1+2j", "'\\ud800'", "[" * 5000):
        kind, found = read_literal(cell)
        assert kind == "text" and json.loads(found) == cell
    assert read_literal("[1, None]") == ("list", "[1,null]")
