"""Mixing, shuffled shards and chat repair on built rows."""

from itertools import product

from pyspark.sql import functions as F

from rosterkit.llm import chat_repair, mixing, shuffled_shards


def fair_targets(sizes, weights=(5, 2, 1), most=3):
    """Share the total by weight, again and again without the sources that are full."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rate = (total - most * sum(sizes[s] for s in full)) / sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and rate * weight[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else rate * weight[s] for s in names}
        full |= over


def test_mix_meets_its_targets_and_repeats(spark):
    rows = [(i, source, 1 + i * 7 % 90) for i in range(3000)
            for source in ["big" if i % 3 else ["a", "b", "c", None, "d"][i % 5]]] + [(9000, "tiny", 2), (9001, "none", 0),
                                                                                    (9001, "none", None), (None, "a", 5)] + [
        (9100 + i, "tiny", 0) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix_sources(docs).collect()
    sizes = {}
    for _, s, n in rows:
        sizes[s] = sizes.get(s, 0) + (n or 0)
    want = fair_targets(sizes)
    assert len(got) == len(rows) and all(0 <= r.copies <= 3 for r in got)
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert abs(own[0].target - want[source]) < 1e-6 * sum(sizes.values())
        assert abs(sum(r.copies * r["size"] for r in own) - want[source]) <= 90
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    assert mixing.mix_sources(docs.limit(0)).isEmpty()


def test_longer_documents_are_drawn_in_proportion_to_their_length(spark):
    rows = [(i, "a", 10 + 10 * (i % 2)) for i in range(8000)] + [(8000, "a", 9000)] + [(9000 + i, "b", 129) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = [r for r in mixing.mix_sources(docs).collect() if r.source == "a"]
    missing = got[0].target - got[0].source_size  # beyond one whole copy; the long document is sure to be drawn
    rate = (missing - 9000) / sum(n * n for _, s, n in rows if s == "a" and n < 9000)
    assert [r.copies for r in got if r["size"] == 9000] == [2]
    for n in (10, 20):
        drawn = [r.copies - 1 for r in got if r["size"] == n]
        assert abs(sum(drawn) / len(drawn) - rate * n) < 0.03


def test_shards_are_even_gapless_and_shuffled(spark, tmp_path):
    rows = [(i, f"text {i % 7}", i) for i in range(1003)] + [(None, None, 1), (5, "text 5", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int").withColumn("a, note: 1", F.col("slot"))
    got = shuffled_shards.write_shards(docs, str(tmp_path / "shards")).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [125] * 3 + [126] * 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(str((r.doc_id, r.text)) for r in got) == sorted(str(r[:2]) for r in rows)
    first = [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot))][:100]
    assert first != sorted(first, key=str)
    assert shuffled_shards.write_shards(docs.limit(0), str(tmp_path / "none")).isEmpty()


def way_cost(given, roles):
    """Cost of reading turns as these roles, or None if no merge or insertion makes that legal."""
    cost, state = 0, chat_repair.START
    for g, role in zip(given, roles):
        if (state, role) not in chat_repair.STEP:
            return None
        cost += chat_repair.STEP[state, role][0] + chat_repair.role_cost(g, role)
        state = role
    return cost


def test_repair_is_the_cheapest_of_all_ways(spark, monkeypatch):
    """Made-up turns; conversations cut into parts of two turns must come out like whole ones."""
    kinds = ["system", "user", "assistant", None]
    given = [g for n in (1, 2, 4) for g in product(kinds, repeat=n)]
    rows = [(i, t, role, f"x{t}") for i, g in enumerate(given) for t, role in enumerate(g)]
    turns = spark.createDataFrame([*rows, rows[0], (None, None, "User ", None)], "conv_id long, turn long, role string, text string")
    want = {i: min(c for ways in [product(range(3), repeat=len(g))] for w in ways if (c := way_cost(g, w)) is not None)
            for i, g in enumerate(given)} | {None: 0}
    texts = []
    for size in (1024, 2):
        monkeypatch.setattr(chat_repair, "PART_TURNS", size)
        got = chat_repair.format_conversations(turns).orderBy("conv_id", "part").collect()
        assert {r.conv_id: r.cost for r in got} == want
        whole = {}
        for r in got:
            whole[r.conv_id] = whole.get(r.conv_id, "") + r.rendered
        texts.append(whole)
    assert all(t.count("<|end|>\n") == t.count("|>\n") - t.count("<|end|>\n") for t in texts[1].values())
    assert texts[0][None] == "<|user|>\n<|end|>\n"
    assert chat_repair.format_conversations(turns.where(F.lit(False))).isEmpty()
