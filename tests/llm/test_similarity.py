"""Near-duplicate documents and embeddings, components, and decontamination against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from recsmith.llm import decontamination as D
from recsmith.llm import near_duplicates as N
from recsmith.llm.links import connected_components
from recsmith.llm.similar_vectors import similar_vectors


def _components(links: dict[int, set[int]]) -> dict[int, int]:
    root = {node: node for node in links}
    changed = True
    while changed:
        changed = False
        for a in links:
            low = min([root[a], *(root[b] for b in links[a])])
            changed |= low != root[a]
            root[a] = low
    return root


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3), (200, 150), (150, 180)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 150: 150, 180: 150, 200: 150}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(3000)])
    texts: list[str | None] = [None, "", "?!", "short text", "Short, text!"]
    for _ in range(12):
        base = random.choice(words, 80)
        for edits in (0, 0, 1, 2, 3, 6):
            copy = base.copy()
            copy[random.integers(0, 80, edits)] = random.choice(words, edits)
            texts.append(" ".join(copy))
    hashes = N.word_hashes()
    sets = [set(N.ngram_set(t or "", hashes).tolist()) for t in texts]
    links = {
        i: {j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)
    }
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, class_id int")
    rows = {r.doc_id: r for r in N.near_duplicates(docs).collect()}
    assert {i: r.n_links for i, r in rows.items()} == {i: len(v) for i, v in links.items()}
    assert {i: r.component_id for i, r in rows.items()} == _components(links)
    assert N.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids_are_documents_of_their_own(spark):
    first, second, third = (" ".join(f"{name}{k}" for k in range(60)) for name in "abc")
    rows = [(1, first), (1, second), (2, second + " more"), (3, third), (3, third), (0, first), (None, "no id"), (None, None), (4, ""), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(str, ((r.doc_id, r.n_links, r.component_id, r.kept) for r in N.near_duplicates(docs).collect())))
    wanted = [(1, 1, 0, False), (1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (3, 1, 3, False), (0, 1, 0, True)]
    wanted += [(None, 0, None, True)] * 2 + [(4, 0, 4, True)] * 2
    assert found == sorted(map(str, wanted))
    left = sorted(map(str, map(tuple, N.without_near_duplicates(docs).collect())))
    assert left == sorted(map(str, [(0, first), (1, second), (3, third), (None, "no id"), (None, None), (4, ""), (4, "")]))


def test_groups_larger_than_a_block_are_compared_as_a_whole(spark):
    rows = [(i, " ".join(f"w{k}" for k in range(100)) + f" end{i}") for i in range(700)]
    found = N.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [tuple(r) for r in found.select("n_links", "component_id").distinct().collect()] == [(699, 0)]


def test_similar_vectors_equal_brute_force(spark):
    random = np.random.default_rng(5)
    base = random.normal(size=(40, 32))
    vectors = [(b + random.normal(size=32) * s).tolist() for b in base for s in (0, 0, 0.1, 0.2, 0.3)]
    labels = [i % 3 if i % 17 else None for i in range(len(vectors))]
    vectors += [None, [0.0] * 32, [float("nan")] * 32, [1.0, None] * 16]
    labels += [1] * 4
    schema = "vec_id long, embedding array<float>, label int, pivots int"
    table = spark.createDataFrame([(i, v, x, 0) for i, (v, x) in enumerate(zip(vectors, labels))], schema)
    unit = np.array(vectors[:200], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    close = unit @ unit.T >= 0.93
    links = {i: {j for j in range(200) if j != i and close[i, j] and labels[i] == labels[j] is not None} for i in range(200)}
    links |= {i: set() for i in range(200, 204)}
    rows = {r.vec_id: r for r in similar_vectors(table).collect()}
    wanted = sum(map(len, links.values()))
    assert 0.9 * wanted <= sum(r.n_links for r in rows.values()) <= wanted
    assert all(r.n_links <= len(links[i]) for i, r in rows.items()) and len(rows) == 204
    assert similar_vectors(table.limit(0)).count() == 0


def test_repeated_and_missing_vector_ids(spark):
    a, b, c = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.999, 0.01, 0.0]
    rows = [(5, a, 0), (5, b, 0), (7, c, 0), (None, b, 0), (None, None, 0), (7, a, None), (5, a, 0)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), shared=1)
    wanted = [(5, 2, 5, True), (5, 2, 5, False), (7, 2, 5, False), (5, 1, 5, True), (None, 1, 5, False), (None, 0, None, True), (7, 0, 7, True)]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, wanted))


def test_a_large_group_is_compared_in_several_tasks(spark):
    """Also where the rows were already dealt by group."""
    from recsmith.llm.links import link_in_tiles

    before = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    for name, value in zip(before, ("-1", "false")):
        spark.conf.set(name, value)
    members = spark.range(400).select(F.col("id").alias("class_id"), F.lit(1).cast("long").alias("copies"), F.lit(3).alias("group"))
    everyone = lambda table: np.ones((table.num_rows, table.num_rows), bool)
    links = link_in_tiles(members.repartition(8, "group"), ["group"], everyone, 40)
    assert links.select(F.spark_partition_id().alias("task")).distinct().count() > 4
    assert {r["sum(links)"] for r in links.groupBy("class_id").sum("links").collect()} == {399}
    for name, value in before.items():
        spark.conf.set(name, value)


def test_benchmark_items_are_found_wherever_they_stand(spark):
    random = np.random.default_rng(7)
    words = np.array(["the", "of", "and"] * 200 + [f"term{i}" for i in range(2000)])
    text = lambda n: " ".join(random.choice(words, n))
    items = [(i, f"{text(25)}. {text(4)}") for i in range(30)] + [(30, None), (31, "")]
    docs, wanted = [(0, None), (1, ""), (2, text(5000))], set()
    for i in range(3, 60):
        item = items[i % 30]
        docs.append((i, f"{text(random.integers(0, 200))} {item[1].upper() if i % 2 else item[1]}, {text(50)}"))
        wanted.add((i, item[0]))
    question_only = items[0][1].split(". ")[0]
    docs.append((60, f"{text(40)} {question_only} {text(40)}"))
    benchmark = D.split_question_answer(spark.createDataFrame(items, "item_id long, text string"))
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit(1))
    found = {(r.doc_id, r.item_id) for r in D.find_contamination(table, benchmark).collect()}
    assert found == wanted
    assert D.find_contamination(table, benchmark.limit(0)).count() == 0
    assert D.find_contamination(table.limit(0), benchmark).count() == 0


def test_items_with_lone_symbols_are_found_at_every_place(spark):
    item = " ".join(f"term{i} {'- ' * (i % 5 < 2)}" for i in range(50)) + ". Yes = term7"
    docs = [(i, f"{'other ' * i}{item} {'other ' * 60}") for i in range(60)]
    benchmark = D.split_question_answer(spark.createDataFrame([(1, item), (2, "Some short one. No")], "item_id long, text string"))
    found = D.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id, r.question_overlap) for r in found.collect()} == {(i, 1, 1.0) for i in range(60)}


def test_one_changed_word_does_not_hide_an_item():
    question, answer = " ".join(f"term{i}" for i in range(40)), "red green blue"
    index = D.ItemIndex([(1, question, answer), (2, "some other question", "")])
    terms, hashes = index.term_codes(), D.word_hashes()
    item = f"{question} {answer}".split()
    copies = [" ".join(["before"] * 30 + item[:at] + ["changed"] + item[at + 1 :] + ["after"] * 30) for at in range(len(item))]
    others = [f"{question} and nothing more", f"{question} red brown black"]
    found = D.contaminated_passages(copies + others, index, terms, hashes, D.LEAST_SCORE, D.LEAST_OVERLAP)
    assert {hit[0] for hit in found} == set(range(len(item)))


def test_short_items_are_found_with_one_changed_word_but_not_with_three():
    random = np.random.default_rng(5)
    words = [f"term{i}" for i in range(900)]
    items = [(i, " ".join(random.choice(words, 8 + i % 14)), " ".join(random.choice(words, 2 + i % 3))) for i in range(60)]
    index = D.ItemIndex(items)
    terms, hashes = index.term_codes(), D.word_hashes()

    def changed(item: tuple[int, str, str], places: list[int]) -> str:
        found = f"{item[1]} {item[2]}".split()
        return " ".join(["before"] * 20 + ["changed" if at in places else w for at, w in enumerate(found)] + ["after"] * 20)

    def found(copies: list[tuple[int, str]]) -> list[bool]:
        texts = [text for _, text in copies]
        hits = {hit[:2] for hit in D.contaminated_passages(texts, index, terms, hashes, D.LEAST_SCORE, D.LEAST_OVERLAP)}
        return [(number, item) in hits for number, (item, _) in enumerate(copies)]

    sizes = [len(f"{item[1]} {item[2]}".split()) for item in items]
    once = found([(item[0], changed(item, [at])) for item, size in zip(items, sizes) for at in range(size)])
    assert sum(once) >= 0.95 * len(once)
    assert not any(found([(item[0], changed(item, [1, size // 2, size - 1])) for item, size in zip(items, sizes)]))


def test_search_returns_all_items_above_the_threshold():
    random = np.random.default_rng(9)
    terms = [f"t{i}" for i in range(60)]
    index = D.ItemIndex([(i, " ".join(random.choice(terms, random.integers(3, 15))), "") for i in range(80)])
    for _ in range(60):
        query = sorted(random.choice(len(index.terms), 15, replace=False).tolist())
        scores = {n: s for n in range(80) if (s := sum(w for t in query for m, w in index.postings[t] if m == n)) >= 0.4}
        assert {n: round(s, 9) for n, s in index.search(query, 0.4)} == {n: round(s, 9) for n, s in scores.items()}
