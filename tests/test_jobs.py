"""Whole jobs and their building blocks on small rows whose results are known."""

from __future__ import annotations

import os
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from tessera.functions.language import with_detected_language
from tessera.operators import graph
from tessera.operators.graph import projection_centrality
from tessera.plans import directory, features, search


def solved_centrality(links, damping=0.85):
    """Strength and centrality by solving the walk's equations directly."""
    members = sorted({m for _, m in links})
    groups = sorted({g for g, _ in links if g is not None})
    held = np.zeros((len(members), len(groups)))
    for g, m in links:
        if g is not None:
            held[members.index(m), groups.index(g)] = 1
    weight = held @ held.T
    np.fill_diagonal(weight, 0)
    strength, n = weight.sum(axis=0), len(members)
    walk = np.where(strength > 0, weight / np.maximum(strength, 1), 1 / n)
    found = np.linalg.solve(np.eye(n) - damping * walk, np.full(n, (1 - damping) / n))
    return dict(zip(members, zip(strength, found)))


@pytest.mark.parametrize("name", ["random", "apart", "alone"])
def test_centrality_equals_direct_solution(spark, name):
    rng = np.random.default_rng(2)
    links = {
        "random": [(f"g{g}", f"m{m}") for g, m in zip(rng.zipf(1.5, 300) % 40, rng.integers(0, 60, 300))],
        # Two groups that never meet, a group with one member and a member without any.
        "apart": [("a", "m1"), ("a", "m2"), ("a", "m3"), ("b", "m4"), ("b", "m5"), ("c", "m6"), (None, "m7")],
        "alone": [("a", "m1"), ("b", "m2")],
    }[name]
    want = solved_centrality(links)
    rows = projection_centrality(spark.createDataFrame(links + links[:5], "g string, m string"), "g", "m").collect()
    assert {r["m"]: r["strength"] for r in rows} == {m: s for m, (s, _) in want.items()}
    assert all(abs(r["centrality"] / want[r["m"]][1] - 1) < 1e-6 for r in rows)


def test_centrality_keeps_texts_out_of_its_rounds(spark, monkeypatch):
    stored, keep = [], graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: stored.append(dict(df.dtypes)) or keep(df))
    links = [("a", "x"), ("a", "y"), ("b", "y"), ("b", "z"), ("c", "z"), (None, "w")]
    assert projection_centrality(spark.createDataFrame(links, "g string, m string"), "g", "m").count() == 4
    rounds = [types for types in stored if "q" in types]
    assert rounds and not any("string" in types.values() for types in rounds)


def test_centrality_of_nothing(spark):
    assert projection_centrality(spark.createDataFrame([], "g string, m string"), "g", "m").count() == 0


# Sentences made up for the test, two or three for each language.
SENTENCES = {
    "en": ["This is a small collection of tools for reading and editing old letters",
           "Maps and pictures from the archive of the city library are in this folder"],
    "fr": ["Ce projet rassemble des outils pour lire les lettres et les cartes anciennes",
           "Nous publions ici le catalogue de la bibliothèque avec une carte du réseau"],
    "de": ["Dieses Projekt sammelt Werkzeuge für die Arbeit mit alten Briefen und Karten",
           "Wir zeigen hier, wie man eine Sammlung von Texten auf dem Rechner liest"],
    "es": ["Este proyecto reúne herramientas para leer las cartas y los mapas de la ciudad",
           "Una colección de textos antiguos con notas sobre la historia del archivo"],
    "pt": ["Este projeto reúne ferramentas para ler as cartas e os mapas da cidade",
           "Uma coleção de textos antigos com notas sobre a história do arquivo"],
    "it": ["Questo progetto raccoglie strumenti per leggere le lettere e le mappe della città",
           "Una collezione di testi antichi con note sulla storia degli archivi"],
    "zh": ["这个项目收集用于阅读旧信件和地图的工具", "本仓库包含 XML 格式的古代文献和历史资料"],
    "yo": ["Ise yi ni awon iwe ati awon ohun elo fun kika iwe atijo ninu ile",
           "Àwọn ìwé àti àwòrán láti inú ilé ìkàwé ni ó wà níbí"],
    "tl": ["Ang proyektong ito ay koleksyon ng mga kagamitan para sa pagbabasa ng mga lumang liham",
           "Nandito ang mga mapa at larawan mula sa aklatan ng lungsod"],
    "sw": ["Mradi huu unakusanya zana za kusoma barua na ramani za zamani katika maktaba ya mji",
           "Hii ni orodha ya vitabu na picha kwa ajili ya wanafunzi wa historia"],
    "xh": ["Le projekthi iqokelela izixhobo zokufunda iileta ezindala kunye neemephu kwaye isimahla kubafundi bonke",
           "Apha kukho iincwadi kunye nemifanekiso ngokuba sifuna ukufundisa abantwana imbali yethu ukuze bayazi"],
    "zu": ["Le projekthi iqoqa amathuluzi okufunda izincwadi ezindala futhi imahhala kubo bonke abafundi noma othisha",
           "Lapha kunezincwadi kanye nezithombe ngoba sifuna ukufundisa izingane umlando wethu ukuze bazi"],
}


def test_language_of_labelled_sentences(spark):
    rows = [(code, text) for code, texts in SENTENCES.items() for text in texts]
    rows += [(None, "1234 !"), (None, None), (None, "Xqzw")]
    found = with_detected_language(spark.createDataFrame(rows, "code string, text string"), "text").collect()
    wrong = [r for r in found if r["detected_language"] != r["code"] and {r["detected_language"], r["code"]} != {"xh", "zu"}]
    assert not wrong
    assert all((r["detected_language_confidence"] is None) == (r["code"] is None) for r in found)


def test_recording_answers_again_changes_nothing(spark, small_dir):
    first = search.record_language_answers(spark, small_dir).collect()
    assert sorted(first) == sorted(search.record_language_answers(spark, small_dir).collect())


@pytest.fixture
def crawl(spark, small_dir, tmp_path):
    """Writes crawled pages with changed fetches and returns their folder."""
    pages = pd.read_parquet(os.path.join(small_dir, "crawled_pages.parquet"))

    def write(name, change):
        folder = tmp_path / name
        folder.mkdir()
        change(pages.copy()).to_parquet(folder / "crawled_pages.parquet", coerce_timestamps="us")
        return str(folder)
    return write


def older_fetches(pages):
    """Every page once more with other people, fetched earlier, and once more failed, fetched later."""
    older, failed = pages.copy(), pages.copy()
    older["html"] = older["html"].str.replace("personnel-list__person-name\">", "personnel-list__person-name\">Old ")
    older["fetched_at"] -= timedelta(days=4000)
    failed["fetched_at"] += timedelta(days=4000)
    failed["http_status"] = 503
    older["page_id"] += 10 ** 6
    failed["page_id"] += 2 * 10 ** 6
    return pd.concat([older, pages, failed])


@pytest.mark.parametrize("job", [directory.scraped_directory, directory.latest_fetch_listing])
def test_older_and_failed_fetches_change_nothing(spark, crawl, job):
    plain = sorted(map(str, job(spark, crawl("plain", lambda p: p)).collect()))
    assert plain and plain == sorted(map(str, job(spark, crawl("more", older_fetches)).collect()))


def test_directory_network_holds_its_own_links(spark, small_dir):
    """Edges link known people to known groups, and the projection counts the groups two people share."""
    rows = directory.directory_network(spark, small_dir).toPandas()
    nodes = rows[rows.element == "node"].set_index("id")["bipartite"]
    links = rows[rows.element == "edge"][["source", "target"]]
    assert nodes.index.is_unique and len(links) == len(links.drop_duplicates())
    assert set(links.source) | set(links.target) <= set(nodes.index)
    assert (nodes[links.target] == 1).all()
    shared = links.merge(links, on="target")
    shared = shared[shared.source_x < shared.source_y].groupby(["source_x", "source_y"]).size()
    found = rows[rows.element == "projection"].set_index(["source", "target"])["weight"]
    assert found.astype(int).to_dict() == shared.to_dict()


def test_linked_roster_keeps_every_member(spark, small_dir):
    staff = pd.read_parquet(os.path.join(small_dir, "staff_directory.parquet"))
    matches = {}
    for r in directory.fuzzy_join(spark, small_dir).collect():
        matches.setdefault(r["committee_member"], []).append((r["name"], r["score"]))
    want = sorted(str((name, member, score, title)) for member, title in
                  staff[["committee_member", "committee_title"]].itertuples(index=False) if member is not None
                  for name, score in matches.get(member, [(member, None)]))
    columns = ["name", "committee_member", "score", "committee_title"]
    assert sorted(str(tuple(r)) for r in directory.link_outer_join(spark, small_dir).select(*columns).collect()) == want


def test_feature_queue_counts_values(spark, small_dir):
    records = pd.read_parquet(os.path.join(small_dir, "serial_records.parquet"))
    rows = features.feature_review_queue(spark, small_dir).collect()
    seen = [r for r in rows if r["record_column"] in records.columns]
    assert seen
    for r in seen:
        cells = records.loc[records.classification == r["classification"], r["record_column"]]
        cells = cells[cells.notna() & ~cells.isin(["", " "])]
        assert (r["non_null"], r["value_counts"]) == (len(cells), cells.value_counts().to_dict())


def test_approximate_profiles_are_close(spark, small_dir):
    records = pd.read_parquet(os.path.join(small_dir, "serial_records.parquet"))
    for r in features.approx_column_profiles(spark, small_dir).collect():
        cells = records.loc[records.classification == r["classification"], r["column_name"]]
        cells = cells[cells.notna() & ~cells.isin(["", " "])]
        non_null, distinct = [r[c] for c in r.asDict() if c not in ("classification", "column_name")]
        assert non_null == len(cells) and abs(distinct - cells.nunique()) <= 1 + 0.2 * cells.nunique()


def test_only_missing_languages_are_detected(spark, small_dir):
    hits = pd.read_parquet(os.path.join(small_dir, "repo_hits.parquet")).set_index("row_id")
    for r in search.detect_missing_only(spark, small_dir).where("entity_kind = 'repo'").collect():
        hit = hits.loc[r["row_id"]]
        known = [v for v in (hit.detected_language, hit.finalized_language) if v is not None and v != "None"]
        if known:
            before = hit.detected_language
            assert r["detected_language"] == (None if before == "None" else before)
