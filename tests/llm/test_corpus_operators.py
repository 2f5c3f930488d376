"""Corpus operators against brute force and round trips, on rows made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from stationflow.llm import decontaminate, lines, mixing, quality, resharding, simhash, substrings, token_files, url_lists, vectors

WORDS = "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper kapok larch maple nutmeg oak pine quince rowan spruce teak".split()
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, label string"


def made_up(draw: random.Random, words: int) -> str:
    return " ".join(draw.choice(WORDS) + str(draw.randrange(400)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents with copies, near copies, nulls, empty texts and one very long text."""
    draw = random.Random(1)
    texts = [made_up(draw, draw.randrange(60, 200)) for _ in range(40)]
    texts += [texts[0]] * 5 + [texts[1] + " end"] + [None, "", " ", "one", "one two", made_up(draw, 40_000)]
    texts.append("intro " + " ".join(texts[2].split()[5:58]) + " outro " + made_up(draw, 50))
    rows = [(n, t, None, None if n % 7 == 0 else f"s{n % 3}", None, "x", "y") for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_simhash_groups_equal_brute_force(docs, empty):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {n: int(r.fingerprint, 16) for n, r in found.items()}
    group = {n: n for n in prints}
    for _ in prints:  # spread the smallest id along links until nothing changes
        new = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
        if new == group:
            break
        group = new
    assert {n: r.component_id for n, r in found.items()} == group
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(group.values())
    assert simhash.near_duplicates(empty).count() == 0


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((60, 16))
    rows = np.vstack([base, base[:30] + 0.03 * draw.standard_normal((30, 16)), base[:5]])
    data = [(n, [float(x) for x in r], n % 2 if n < 60 else (n - 60) % 30 % 2) for n, r in enumerate(rows)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [None] * 16, 1), (203, [float("nan")] * 16, 1), (204, data[0][1], None), (205, [], 1), (206, [1.0, 2.0], 1)]
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(data + odd, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    labels = np.array([d[2] for d in data])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    assert [found[n].n_links for n in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert near.sum() > len(rows)
    assert all(found[n].n_links == 0 and found[n].component_id == n and found[n].kept for n in range(200, 207))


def test_links_of_a_dense_label_are_found(spark):
    draw = np.random.default_rng(12)
    noise = lambda rows, size: size * draw.standard_normal((rows, 32)) / 32**0.5
    rows = np.eye(32)[0] + noise(6000, 0.33)
    rows[:400] = rows[400:800] + noise(400, 0.15)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    data = spark.createDataFrame([(n, r.tolist(), 1) for n, r in enumerate(rows)], "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in vectors.near_duplicate_vectors(data, window=4).collect()}
    assert links.sum() >= 700 and all(found[n] <= links[n] for n in found)
    assert sum(found.values()) >= 0.99 * links.sum()


def test_token_files_round_trip(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    found = {r.doc_id: r for r in token_files.tokenize_documents(docs, path, 2).collect()}
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (found[row.doc_id].start, found[row.doc_id].n_tokens) == (start, len(ids))
        assert found[row.doc_id].ids_crc32 == token_files.zlib.crc32(ids.tobytes())
        start += len(ids)
    assert token_files.tokenize_documents(empty, path, 2).count() == 0


def test_sequences_are_read_one_by_one(docs, workdir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    parts = token_files.write_token_files(docs, workdir, path, 2, ["doc_id"], length=32).collect()
    part = max(parts, key=lambda p: p.tokens)
    ids, mask = token_files.read_sequence(f"{workdir}/{part.name}.sequences.arrow", (part.tokens - 1) // 32)
    assert len(ids) == 32 and mask.sum() == (part.tokens - 1) % 32 + 1 and ids[mask][-1] == 2


def test_mix_reaches_its_targets(docs, empty):
    found = mixing.mix_documents(docs).collect()
    total = sum(r.size for r in found)
    assert sum({(r.source_size, r.target) for r in found} and {r.source_size: r.target for r in found}.values()) == pytest.approx(total)
    for size, target in {(r.source_size, r.target) for r in found}:
        own = [r for r in found if r.source_size == size]
        assert target <= 3 * size + 1e-6 and all(r.taken <= 3 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own)
    assert all(0 <= p <= 1 for r in found for p in r.positions)
    assert mixing.training_order(docs).count() == sum(len(r.positions) for r in found)
    assert mixing.mix_documents(empty).count() == 0


def test_documents_know_their_places_in_training(docs, empty):
    placed = mixing.with_places(mixing.mix_documents(docs)).collect()
    assert all(len(r.places) == len(r.positions) for r in placed)
    found = {place: r.doc_id for r in placed for place in r.places}
    assert [found[n + 1] for n in range(len(found))] == [r.doc_id for r in mixing.training_order(docs).collect()]
    assert mixing.with_places(mixing.mix_documents(empty)).count() == 0


def test_flow_moves_the_fewest_bytes():
    cost = [[int(a != b) for b in range(3)] for a in range(2)]
    flow = resharding.cheapest_flow([60, 30], [30, 30, 30], cost)
    assert [sum(row) for row in flow] == [60, 30] and [sum(c) for c in zip(*flow)] == [30, 30, 30]
    assert sum(f * c for fs, cs in zip(flow, cost) for f, c in zip(fs, cs)) == 30


def test_shards_have_near_equal_bytes(spark, empty):
    draw = random.Random(3)
    rows = [(n, made_up(draw, 20) if n % 5 else "the same text", None, None, None, "old", None) for n in range(600)]
    sharded, _ = resharding.reshard(spark.createDataFrame(rows, DOCS), 6, 8)
    found = resharding.number_slots(sharded).collect()
    sizes = [sum(r.size for r in found if r.shard == s) for s in range(8)]
    assert len(found) == 600 and max(sizes) - min(sizes) < 400
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(sum(r.shard == s for r in found))) for s in range(8))
    assert len({r.shard for r in found if r.size == 14}) == 1
    assert resharding.reshard(empty, 6, 8)[0].count() == 0


def test_leaks_are_found_and_paraphrases_too(spark, docs, empty):
    draw = random.Random(4)
    items = [made_up(draw, n) + ". " + made_up(draw, 6) for n in (10, 30)]
    reworded = " ".join(w if n % 9 else "other" for n, w in enumerate(items[1].split()))
    extra = [(900 + n, made_up(draw, 90) + " " + t.upper() + " " + made_up(draw, 90), None, None, None, None, None) for n, t in enumerate([*items, reworded])]
    every = docs.union(spark.createDataFrame(extra, DOCS))
    benchmark = spark.createDataFrame([(1, items[0]), (2, items[1]), (3, None), (4, "")], "item_id bigint, text string")
    found = every.select("doc_id", decontaminate.find_leaks(every, benchmark).alias("leaks")).where("size(leaks) > 0").collect()
    assert {(r.doc_id, x.item_id) for r in found for x in r.leaks} == {(900, 1), (901, 2), (902, 2)}
    assert decontaminate.drop_contaminated(empty, benchmark).count() == 0
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_long_items_are_found_whole(spark, docs):
    draw = random.Random(14)
    items = [made_up(draw, n - 6) + ". " + made_up(draw, 6) for n in (65, 200, 500)]
    reworded = [" ".join(w if n % 5 else "other" for n, w in enumerate(t.split())) for t in items]
    halves = [" ".join(t.split()[: len(t.split()) // 2]) for t in items]  # too little of an item to count
    extra = [(900 + n, made_up(draw, 300) + " " + t + " " + made_up(draw, 300), None, None, None, None, None) for n, t in enumerate(items + reworded + halves)]
    every = docs.union(spark.createDataFrame(extra, DOCS))
    leaks = decontaminate.find_leaks(every, spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"))
    found = every.select("doc_id", leaks.alias("leaks")).where("size(leaks) > 0").collect()
    assert {(r.doc_id, x.item_id) for r in found for x in r.leaks} == {(900 + n, n % 3) for n in range(6)}
    assert all(abs(x.word - 300) <= 64 for r in found for x in r.leaks)


def test_quality_is_learned_from_other_documents(spark, empty):
    draw = random.Random(5)
    rows = [(n, made_up(draw, 80) if n % 2 else " ".join(w + "!!" for w in made_up(draw, 80).upper().split())) for n in range(400)]
    texts = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(400)] + [(1, None)], "doc_id bigint, quality int")
    model = quality.train_quality(texts, labels)
    scored = texts.select("doc_id", quality.held_out().alias("held_out"), quality.quality_score(model).alias("score")).collect()
    unseen = [r for r in scored if r.held_out and r.doc_id < 400]
    assert len(unseen) > 50 and all((r.score >= 0.7) == (r.doc_id % 2 == 1) for r in unseen)
    assert all(0 <= r.score <= 1 for r in scored)
    assert quality.drop_low_quality(empty, labels.limit(0)).count() == 0


def test_quality_is_learned_from_whole_texts(spark, monkeypatch):
    learned = {}
    monkeypatch.setattr(quality, "fit", lambda bags, labels: learned.update(bags=[len(b) for b in bags], labels=labels.tolist()))
    monkeypatch.setattr(quality, "MOST_PASSAGES", 1600)
    sizes = {n: 1024 * (90 if n % 3 else 1) for n in range(60)} | {60: 1024 * 101, 61: 10}
    texts = spark.createDataFrame([(n, "x" * size) for n, size in sizes.items()], "doc_id bigint, text string")
    labels = spark.createDataFrame([(n, 1) for n in range(61)] + [(61, 1), (61, 0), (0, 1)], "doc_id bigint, quality int")
    quality.train_quality(texts, labels)
    assert set(learned["bags"]) == {1, 90} and 1600 - 90 < sum(learned["bags"]) <= 1600
    assert set(learned["labels"]) == {1.0}


def test_leaks_equal_brute_force(spark):
    draw = random.Random(21)
    items = [made_up(draw, draw.randrange(12, 40)) + ". " + made_up(draw, 5) for _ in range(12)]
    texts = []
    for n in range(80):  # invented texts, each with an item in which a share of the words is exchanged
        kept = draw.choice([0.3, 0.5, 0.9, 1])
        words = [w if draw.random() < kept else made_up(draw, 1) for w in items[n % 12].split()]
        texts.append(f"{made_up(draw, 60)} {' '.join(words)} {made_up(draw, 60)}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    leaks = decontaminate.find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"))
    found = {(r.doc_id, x.item_id) for r in docs.select("doc_id", leaks.alias("leaks")).collect() for x in r.leaks}

    def common(a: list[str], b: list[str]) -> float:
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b, 1):
                new.append(row[j - 1] + 1 if x == y else max(row[j], new[-1]))
            row = new
        return row[-1] / len(a)

    split = lambda text: text.replace(".", " ").split()
    wanted = {
        (d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
        if common(split(item), split(text)) >= 0.7 and common(split(item.split(". ")[1]), split(text)) >= 0.5
    }
    assert found == wanted and 30 < len(wanted) < 80


def test_repeated_passages(docs, empty):
    found = {r.doc_id: r for r in substrings.repeated_passages(docs).collect()}
    assert set(found) == {0, 1, 2, 40, 41, 42, 43, 44, 45, 52}
    cleaned = {r.doc_id: r.text for r in substrings.remove_repeated_passages(docs).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert cleaned[0] == texts[0] and cleaned[40] == "" and cleaned[2] == texts[2]
    assert cleaned[52].startswith("intro ") and len(cleaned[52]) < len(texts[52])
    assert {n: t for n, t in cleaned.items() if n not in found} == {n: t for n, t in texts.items() if n not in found}
    assert substrings.repeated_passages(empty).count() == 0


def test_phrases_of_several_documents_are_no_passage(spark):
    draw = random.Random(15)
    sources = [made_up(draw, 60) for _ in range(80)]
    mixed = []
    for n in range(0, 80, 4):  # invented texts, put together from whole chunks of four others, under 16 words each
        parts = []
        for text in sources[n : n + 4]:
            data = np.frombuffer(text.encode(), np.uint8)
            ends = substrings.chunk_ends(data, np.array([0, len(data)])).tolist()
            last = next(e for e in ends[2:] if e - ends[1] >= 50)
            parts.append(text[ends[1] : last] if len(text[ends[1] : last].split()) < 16 else "")
        mixed.append("".join(parts))
    found = substrings.repeated_passages(spark.createDataFrame(list(enumerate(sources + mixed)), "doc_id bigint, text string"))
    assert found.count() == 0


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("crowd", [lines.CROWD, 2])
def test_line_classes_equal_brute_force(spark, empty, monkeypatch, crowd):
    monkeypatch.setattr(lines, "CROWD", crowd)
    draw, texts = random.Random(6), []
    seeds = [made_up(draw, 4) for _ in range(12)]
    for n in range(60):
        line = list(draw.choice(seeds))
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(line))
            line[at : at + draw.randrange(2)] = draw.choice(["", "é", "xy"])
        texts.append("".join(line) + "\nshort")
    found = lines.repeated_lines(spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id int, text string")).collect()
    own = [t.split("\n")[0] for t in texts]
    group = list(range(60))
    for _ in group:
        new = [min(group[b] for b in range(60) if distance(own[a], own[b]) <= 2) for a in range(60)]
        if new == group:
            break
        group = new
    classes = {g: {n for n in range(60) if group[n] == g} for g in set(group) if group.count(g) > 1}
    classes["short"] = set(range(60))
    got: dict[int, set[int]] = {}
    for row in found:
        got.setdefault(row.class_id, set()).add(row.doc_id)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, classes.values()))
    assert {r.doc_id for r in found if r.kept} == {min(c) for c in classes.values()}
    assert lines.remove_repeated_lines(empty).count() == 0


def test_captures_are_judged_by_the_list_of_their_time(spark):
    entries = spark.sql("""select * from values ('Spam.example', date'2025-01-10', true), ('spam.example', date'2025-02-01', false),
        ('a.b.example', date'2025-01-01', true), (null, date'2025-01-01', true) as t(domain, dated, listed)""")
    captures = spark.sql("""select *, 'own' as domain from values (1, 'http://www.SPAM.example:80/x', timestamp'2025-01-09'), (2, 'https://u@www.spam.example/x', timestamp'2025-01-31 23:00:00'),
        (3, 'http://spam.example', timestamp'2025-02-01'), (4, 'http://a.b.example', timestamp'2030-01-01'), (5, 'http://b.example', timestamp'2030-01-01'),
        (6, null, timestamp'2025-01-31'), (7, 'http://spam.example', null), (8, 'notspam.example', timestamp'2025-01-31') as t(id, url, fetched_at)""")
    judged = url_lists.judge_captures(captures, entries)
    assert {r.id: r.listed_domain for r in judged.collect() if r.listed_domain} == {2: "spam.example", 4: "a.b.example"}
    assert judged.count() == 8 and url_lists.drop_listed(captures, entries).columns == captures.columns
    assert url_lists.judge_captures(captures.limit(0), entries).count() == 0


def test_an_entry_holds_from_its_hour(spark):
    entries = spark.sql("""select * from values ('spam.example', timestamp'2025-01-10 15:00:00', true), ('spam.example', timestamp'2025-01-10 18:00:00', false) as t(domain, dated, listed)""")
    captures = spark.range(24).selectExpr("id", "'http://spam.example' as url", "timestamp'2025-01-10' + make_interval(0, 0, 0, 0, cast(id as int)) as fetched_at", "'own' as host", "id as time", "'x' as row")
    judged = url_lists.judge_captures(captures, entries)
    assert {r.id for r in judged.collect() if r.listed_domain} == {15, 16, 17}
    assert judged.columns == [*captures.columns, "listed_domain"]


def test_columns_of_any_name_are_kept(docs):
    named = docs.selectExpr("*", "doc_id as _position", "doc_id as position", "doc_id as hash", "doc_id as _hash", "doc_id as block", "doc_id as row")
    ordered = mixing.training_order(named)
    assert ordered.columns == named.columns and ordered.where("position <> doc_id or row <> doc_id").count() == 0
    sharded, _ = resharding.reshard(named, 2, 3)
    assert set(sharded.columns) == set(named.columns) and sharded.where("hash = doc_id and _hash = doc_id and block = doc_id").count() == docs.count()
