"""Operators that compare documents, hosts or messages, against brute force on made-up rows."""

import random

import numpy as np
import pytest

from reviewlens.llm import host_trust, outliers, quotes, shards, simhash
from tests.llm.test_text_operators import ODD, documents


def components(values, max_bits):
    near = np.bitwise_count(values[:, None] ^ values) <= max_bits
    found = np.arange(len(values))
    while True:
        lower = np.where(near, found[None, :], len(values)).min(axis=1)
        if (lower == found).all():
            return found
        found = lower


def test_near_links_connect_what_brute_force_connects(spark):
    rng = random.Random(11)
    centres = [rng.getrandbits(64) for _ in range(20)]
    values = {0, *centres}
    for _ in range(400):  # chains and clusters of near values
        value = rng.choice(sorted(values))
        for _ in range(rng.randint(1, 5)):
            value ^= 1 << rng.randrange(64)
        values.add(value)
    values = np.array(sorted(values), dtype=np.uint64)
    want = components(values, 3)
    distinct = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    for node_size in (8_000, 5):  # the small size divides nodes down to the last level
        links = simhash.near_links(distinct, 3, node_size)
        roots = {r["node"]: r["root"] for r in simhash.smallest_reachable(links.toDF("a", "b")).collect()}
        got = [roots.get(int(v), int(v)) for v in values.view(np.int64)]
        assert len(set(zip(got, want.tolist()))) == len(set(got)) == len(set(want.tolist()))


def test_duplicates_of_odd_texts_and_an_empty_table(spark):
    docs = documents(spark, ODD)
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    assert len(found) == len(ODD) and found[0] == found[1] == found[2] == 0 and found[7] == found[8] == 7
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_quality_rules_reject_outliers_and_keep_the_rest(spark):
    rng = random.Random(13)
    plain = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(120)) for _ in range(80)]
    noisy = [t.replace(" ", "$$$ ") for t in plain[:5]]
    rows = {r["doc_id"]: r for r in outliers.quality_verdicts(documents(spark, [*plain, *noisy, *ODD])).collect()}
    assert all(rows[i]["kept"] for i in range(80)) and not any(rows[i]["kept"] for i in range(80, 85))
    assert all(rows[i]["base_failed"] for i in range(85, 85 + len(ODD)))
    text = "a b c\na b c\nx $| a b c"
    r = outliers.text_statistics(documents(spark, [text]), ["doc_id"]).first()
    assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (11, 12, 2, 1, 9)
    assert outliers.quality_verdicts(documents(spark, ODD).limit(0)).count() == 0


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    rng = random.Random(17)
    texts = ["z" * rng.randint(0, 900) + str(i) for i in range(3000)] + ["copied text"] * 1500 + ODD
    docs = documents(spark, texts)
    rows = shards.shard_documents(docs, 8).collect()
    loads, slots, homes = {}, {}, {}
    for r in rows:
        loads[r["shard"]] = loads.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        homes.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert len(rows) == len(texts) and max(loads.values()) < 1.02 * min(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(h) == 1 for h in homes.values())
    assert shards.schedule([("a", 5), ("b", 4), ("c", 3), ("d", 3)], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}
    assert shards.shard_documents(docs.limit(0)).count() == 0


def test_trust_follows_links_and_distrust_goes_back(spark):
    rules = [host_trust.Rule("allow", "good.org", "/"), host_trust.Rule("block", "bad.com", "/"), host_trust.Rule("allow", "bad.com", "/ok/")]
    link = '<a href="http://{}/x">'
    pages = [
        (1, "http://good.org/a", link.format("friend.net") * 2), (2, "http://Sub.BAD.com/x?y", None), (3, "http://bad.com/ok/1", ""),
        (4, "http://friend.net/", ""), (5, "http://shady.net/p#q", link.format("sub.bad.com")), (6, None, None), (7, "no scheme", ""), (8, "http://good.org", ""),
    ] + [(10 + i, f"http://sub.bad.com/{i}", "") for i in range(40)]
    found = {r["page_id"]: r for r in host_trust.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert [found[i]["verdict"] for i in range(1, 9)] == ["allow", "block", "allow", "allow", "block", "allow", "allow", "allow"]
    assert found[3]["rule"] == "bad.com/ok/" and found[5]["rule"] is None and found[8]["path"] == "" and found[8]["rule"] is None
    assert (found[2]["host"], found[2]["path"], found[6]["host"]) == ("sub.bad.com", "/x", "")
    assert (found[4]["trust_share"], found[4]["distrust_share"]) == (1, 0) and found[5]["path"] == "/p"


def test_distrust_reaches_every_host_that_links_only_to_a_blocked_one(spark):
    rules = [host_trust.Rule("block", "bad.com", "/"), host_trust.Rule("allow", "good.org", "/")]
    schema = "page_id long, url string, html string"
    to_bad, mixed = '<a href="http://bad.com/">', "".join(f'<a href="http://site{i}.net/">' for i in range(9))
    linkers = [(i, f"http://linker{i}.net/", to_bad) for i in range(20)] + [(20, "http://directory.net/", to_bad + mixed), (21, "http://praised.net/", to_bad)]
    praise = [(100 + i, f"http://good.org/{i}", '<a href="http://praised.net/">') for i in range(20)]
    for crawled in (1, 400):
        pages = linkers + praise + [(1000 + i, f"http://bad.com/{i}", mixed) for i in range(crawled)]
        found = {r["page_id"]: r["verdict"] for r in host_trust.judge_pages(spark.createDataFrame(pages, schema), rules).collect()}
        assert {found[i] for i in range(20)} == {"block"} and found[20] == found[21] == "allow", crawled


def dense_share(seed: np.ndarray, links: np.ndarray) -> np.ndarray:
    """PageRank over a dense matrix (links[i, j] from i to j), from seeds over that from all, without each host's own start."""
    parts = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
    reach = np.linalg.inv(np.eye(len(seed)) - host_trust.DAMPING * parts.T) - np.eye(len(seed))
    from_all = reach @ np.ones(len(seed))
    return np.where(from_all > 0, reach @ seed / np.where(from_all > 0, from_all, 1), 0)


@pytest.mark.parametrize("sent_hosts", [host_trust.MAX_SENT_HOSTS, 0])
def test_shares_equal_a_dense_page_rank(spark, monkeypatch, sent_hosts):
    monkeypatch.setattr(host_trust, "MAX_SENT_HOSTS", sent_hosts)
    draw = np.random.default_rng(5)
    links = draw.integers(1, 5, (9, 9)) * (draw.random((9, 9)) < 0.3)
    np.fill_diagonal(links, 0)
    trust, distrust = np.zeros(9), np.zeros(9)
    trust[[0, 3]], distrust[[1, 5]], settled = [1, 0.5], [1, 0.25], np.arange(9) < 2
    seeds = spark.createDataFrame([(f"h{i}", float(trust[i]), float(distrust[i]), bool(settled[i])) for i in range(9)], "host string, trust double, distrust double, settled boolean")
    edges = spark.createDataFrame([(f"h{i}", f"h{j}", int(links[i, j])) for i, j in zip(*np.nonzero(links))], "source string, target string, links long")
    found = {r["host"]: r for r in host_trust.rank_shares(seeds, edges, tolerance=1e-6).collect()}
    for kind, seed, matrix in (("trust_share", trust, links), ("distrust_share", distrust, links.T)):
        expected = dense_share(seed, np.where(settled[None, :], 0, matrix))
        assert np.allclose([found[f"h{i}"][kind] if f"h{i}" in found else 0 for i in range(9)], expected, atol=1e-4)


def test_links_without_a_scheme_name_their_host(spark):
    html = """<a href="//Other.example/x?u=http://c.net/"> <a href='https://b.org'> <a href=//other.example> <a href="/a//b"> <a href="x//y">"""
    pages = spark.createDataFrame([("http://a.com/", html)], "url string, html string")
    assert sorted(map(tuple, host_trust.host_links(pages).collect())) == [("a.com", "b.org", 1), ("a.com", "other.example", 2)]


def test_quotations_link_to_the_latest_source(spark):
    # Made-up chat turns: 2 answers 0 past 1; 3 answers 2 and carries its quotation one level deeper.
    turns = [
        (1, 0, "user", "Where is  the key?\nThanks"), (1, 1, "user", "Unrelated"), (1, 2, "assistant", "> where is the KEY?\nIn the box"),
        (1, 3, "user", ">> Where is the key?\n> In the box\nFound it"), (1, 4, None, None), (2, 0, "user", "> In the box\nquotes nothing here"), (2, None, "user", "x"),
    ]
    found = {(r["conv_id"], r["turn"]): r for r in quotes.link_quotations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert [found[1, t]["reply_to"] for t in range(5)] == [None, None, 0, 2, None]
    assert [found[1, t]["thread"] for t in range(5)] == [0, 1, 0, 0, 4]
    assert found[1, 3]["quote_depth"] == 2 and found[1, 3]["formatted"] == "<|user|>\nFound it"
    assert found[2, 0]["reply_to"] is None and len(found) == len(turns)


def test_quotations_link_at_every_level_and_however_wrapped(spark):
    # Made-up chat turns.
    texts = {
        0: "Where is the key?", 1: "The spare one hangs behind the blue door, next to the old map of the harbour.", 2: "鍵はどこにありますか",
        3: "> Ann wrote:\n> > Where is the key?\nNo idea", 4: "> hangs behind the\n> blue door, next to the old\n> map\nThanks", 5: "> Where is\n> the key?\nHere",
        6: "> 鍵はどこ\n> にありますか\n箱の中", 7: ">>> Where is the key?\n>> No\n>> idea\n> unknown words\nWell", 8: "> > The spare one hangs behind the blue door\n> Here\nGood",
    }
    rows = [(1, turn, "user", text) for turn, text in texts.items()]
    found = quotes.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r["turn"]: r["reply_to"] for r in found} == {0: None, 1: None, 2: None, 3: 0, 4: 1, 5: 0, 6: 2, 7: 3, 8: 5}


def test_pipeline_keeps_documents_columns(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns and 0.7 * docs.count() < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, sf001).where("round_trip").count() > 0
