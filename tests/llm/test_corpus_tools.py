"""The corpus preparation operators against brute force, on small rows made up for the tests."""

import json
import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from leafmill.llm import chat, packing, passages, quality_model, quality_rules, secrets, sharding, simhash, subwords, vector_search
from leafmill.llm.word_encoder import WordEncoder

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, part int"


def prose(seed: int, n: int) -> str:
    """Invented words, so that texts of different seeds share no passage."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), 7) for i, t in texts], DOCS)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


ODD = [None, "", " \n\t", "Hello, WORLD! it's 3.14", "naïve Ünïcode Σας ﬁ 漢字  x\x85y", "a\x00b <|endoftext|> c", "x" * 5000, "word " * 3000]


def test_words_give_the_tokenizers_ids():
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    whole, words = Tokenizer.from_file(path), WordEncoder(open(path, encoding="utf-8").read())
    for text in [t for t in ODD if t is not None] + [prose(1, 500)]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_places_every_piece_once(spark):
    docs = table(spark, list(enumerate(ODD)) + [(3, ODD[3]), (3, ODD[3])])
    placed = packing.pack(packing.cut_pieces(docs, tokenizer("word_bpe_49k.json"), capacity=64), capacity=64).toPandas()
    assert placed.groupby("doc_id").start.min().eq(0).all() and len(placed) >= docs.count()
    for _, rows in placed.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == (rows.length.cumsum() - rows.length).tolist() and rows.length.sum() <= 64
    empty = packing.pack(packing.cut_pieces(docs.limit(0), tokenizer("word_bpe_49k.json")))
    assert empty.count() == 0


def fewest(sizes, room):
    """The least number of sequences, by trying every first fit."""
    best = len(sizes)

    def go(rest, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if not rest:
            best = len(bins)
            return
        for i in {b: i for i, b in enumerate(bins) if b >= rest[0]}.values():
            go(rest[1:], bins[:i] + [bins[i] - rest[0]] + bins[i + 1 :])
        go(rest[1:], bins + [room - rest[0]])

    go(sorted(sizes, reverse=True), [])
    return best


def test_plans_stay_near_the_optimum():
    rng = random.Random(5)
    for _ in range(200):
        sizes = [rng.randint(1, 10) for _ in range(rng.randint(1, 9))]
        runs, used = packing.plan_packing({s: sizes.count(s) for s in sizes}, 10)
        assert fewest(sizes, 10) <= used <= fewest(sizes, 10) + 1


def test_a_new_region_takes_rows_only_into_itself(spark):
    rows = spark.range(4000).withColumnRenamed("id", "doc_id")
    layout = sharding.regular_layout(8)
    placed = sharding.place(sharding.place(rows, "doc_id", layout), "doc_id", sharding.with_new_region(layout), "grown").toPandas()
    moved = placed[placed["shard"] != placed["grown"]]
    assert set(moved["grown"]) == {8} and 250 < len(moved) < 650
    assert placed["shard"].value_counts().between(380, 620).all()
    slots = sharding.shard_documents(table(spark, list(enumerate(ODD)) + [(None, "a"), (1, "")]), layout, layout).toPandas()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in slots.groupby("shard")) and len(slots) == len(ODD) + 2


def test_close_fingerprints_form_the_components_of_all_pairs(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for x in list(prints):
        for _ in range(4):
            x ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.add(x)
    signed = [x - 2**64 if x >= 2**63 else x for x in prints]
    root = {x: x for x in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(signed, 2):
        if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
            root[max(find(a), find(b))] = min(find(a), find(b))
    want = {x: find(x) for x in signed if any(find(y) == find(x) for y in signed if y != x)}
    frame = spark.createDataFrame([(x,) for x in signed], "fingerprint bigint")
    for part in (50_000, 2):
        got = simhash.connected_components(simhash.close_links(frame, 3, part=part))
        assert {r["node"]: r["root"] for r in got.collect()} == want


def test_near_copies_leave_one_document(spark):
    text = prose(9, 400)
    docs = table(spark, [(4, text), (2, text), (2, text), (9, prose(10, 400)), (5, None), (6, "")])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 5, 9]


def test_repeated_passages_are_found_and_cut(spark):
    shared = prose(1, 80)
    changed = shared.split()
    changed[40] = "other"
    docs = table(spark, [(1, prose(2, 60) + " " + shared), (2, prose(3, 90) + "\n" + shared + " " + prose(4, 70)), (3, " ".join(changed)), (4, prose(5, 300)), (5, None), (6, ""), (7, "was " * 900)])
    found = {(r["doc_id"], r["source_id"]): r for r in passages.repeated_passages(docs).collect()}
    assert set(found) == {(2, 1), (3, 1)}
    assert (found[2, 1]["start_word"], found[2, 1]["n_words"], found[2, 1]["source_start_word"]) == (90, 80, 60)
    left = {r["doc_id"]: r["text"] for r in passages.remove_repeats(docs).collect()}
    assert set(left) == {1, 2, 4, 5, 6, 7} and left[2].split() == (prose(3, 90) + " " + prose(4, 70)).split()


def test_fragments_elsewhere_do_not_hide_a_repeat(spark):
    words = prose(1, 70).split()
    texts = [words[:40], words[30:], words, words, ["was"] * 40, ["was"] * 60, ["was"] * 60]
    docs = table(spark, [(i, f"{prose(10 + i, 60)} {' '.join(t)} {prose(20 + i, 60)}") for i, t in enumerate(texts)])
    found = passages.repeated_passages(docs).groupBy("doc_id", "source_id").agg(F.min("start_word"), F.max("n_words"))
    assert {tuple(r) for r in found.collect()} == {(3, 2, 60, 70), (6, 5, 60, 60)}


def test_an_exact_passage_is_found_inside_pages_of_one_template(spark):
    core, template = prose(1, 52), prose(2, 200).split()
    # Every page fills in two of five words itself.
    page = lambda seed: [own if n % 5 < 2 else word for n, (word, own) in enumerate(zip(template, prose(seed, 200).split()))]
    docs = table(spark, [(i, " ".join([*page(i + 10)[:100], core, *page(i + 10)[100:]])) for i in (1, 2)])
    (found,) = passages.repeated_passages(docs).collect()
    assert found["similarity"] >= 0.8 and found["start_word"] <= 100 and found["start_word"] + found["n_words"] >= 152


def test_seeds_do_not_depend_on_the_texts_beside():
    texts = ["", prose(1, 400), "a b", "was " * 900, prose(2, 12), " \n", prose(3, 21) + " \u3000", ""]
    owner, *together = passages.seeds(texts)
    for i, text in enumerate(texts):
        _, *alone = passages.seeds([text])
        assert all((a[owner == i] == b).all() and len(b) == (owner == i).sum() for a, b in zip(together, alone))
    assert set(owner) == {1, 3, 4, 6}


def test_statistics_match_a_plain_count():
    text = "a b c\na b c\n\nx # y a b c"
    assert quality_rules.text_statistics(text) == (12, 12, 1, 1, 9)
    assert quality_rules.text_statistics(None) == quality_rules.text_statistics("") == (0,) * 5


def test_outliers_go_and_regular_documents_stay(spark):
    good = [(i, prose(i, 120 + i)) for i in range(80)]
    noisy = [(100 + i, " ".join(w + "$$$" for w in prose(i, 150).split())) for i in range(8)]
    docs = table(spark, good + noisy + [(200, None), (201, "short")])
    assert {r["doc_id"] for r in quality_rules.keep_good(docs).collect()} == set(range(80))
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_a_source_is_judged_by_its_own_documents(spark):
    marked = lambda seed: " ".join(w + "$" for w in prose(seed, 120).split())
    plain = [(i, prose(i, 120), "en", "web") for i in range(120)] + [(120, marked(120), "en", "web")]
    # Every document of this small source has its words marked; null is a source like any other.
    listed = [(200 + i, marked(200 + i), "en", None) for i in range(40)]
    docs = spark.createDataFrame(plain + listed, "doc_id bigint, text string, lang string, source string")
    assert {r["doc_id"] for r in docs.select("doc_id").subtract(quality_rules.keep_good(docs).select("doc_id")).collect()} == {120}


def test_the_tightest_half_is_found_among_many_outliers(spark):
    rng = np.random.default_rng(2)
    regular, others = rng.normal([5, 1, 0, 2], 0.4, (60, 4)), rng.normal([9, 4, 3, 0], 0.9, (45, 4))
    rows = [("g", x.tolist(), i % quality_rules.PARTS) for i, x in enumerate(np.concatenate([regular, others]))]
    found = quality_rules._estimates(spark.createDataFrame(rows, "group string, x array<double>, part int"), steps=5).first()
    assert found["n"] == 105 and np.abs(np.array(found["centre"]) - regular.mean(axis=0)).max() < 0.3


def test_texts_survive_encoding(spark):
    docs = table(spark, list(enumerate([*ODD, "a  b ▁ c ", "▁"])))
    encoded = subwords.encode_texts(docs, tokenizer("piece_bpe_32k.model"))
    assert {r["restored"] for r in encoded.where("ids is not null").collect()} == {True}
    decoded = subwords.decode_ids(encoded, tokenizer("piece_bpe_32k.model"))
    assert {r["doc_id"]: r["text"] for r in decoded.collect()} == {r["doc_id"]: r["text"] for r in docs.collect()}


def test_ids_are_those_of_the_models_own_encoder():
    import sentencepiece

    model = open(tokenizer("piece_bpe_32k.model"), "rb").read()
    own, codec = sentencepiece.SentencePieceProcessor(model_proto=model), subwords.SubwordCodec.from_model(model)
    rng = random.Random(3)
    mixed = ["".join(rng.choices("aeinst  TH.\n10é漢", k=rng.randint(1, 60))) for _ in range(2000)]
    for text in [t for t in ODD if t is not None] + [prose(1, 500), "to the internationalisation of Strings", "ab" * 3000, *mixed]:
        assert codec.encode(text).tolist() == own.encode(text)


def test_segmentation_has_the_highest_score():
    pieces = {"a": (0, -2.0), "b": (1, -2.0), "ab": (2, -3.0), "ba": (3, -1.5), "aba": (4, -4.5), "▁": (5, -0.5)}
    codec = subwords.SubwordCodec(pieces, list(range(10, 266)))
    score = {number: s for _, (number, s) in pieces.items()}

    def best(text):
        return max((pieces[text[:n]][1] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in pieces), default=float("-inf")) if text else 0.0

    for word in ("abab", "babaab", "aabba"):
        assert sum(score[i] for i in codec.segment(" " + word)) == best("▁" + word)


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in rng.normal(size=(60, 8)).round(2)]
    vectors += [vectors[0]] * 20  # more copies than results
    rows = list(enumerate(vectors)) + [(500, None), (501, [None] * 8), (502, [float("nan")] * 8)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").select("vec_id", vector_search.to_integers("embedding").alias("vector"))
    got = vector_search.nearest_vectors(frame, F.col("vec_id") % 10 == 0, k=5).toPandas()
    whole = np.floor(np.array(vectors, np.float32).astype(np.float64) * 1024).astype(int)
    for q in range(0, len(vectors), 10):
        scores = whole @ whole[q]
        want = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        mine = got[got["query_id"] == q].sort_values("rank")
        assert list(zip((-mine["score"]).tolist(), mine["vec_id"].tolist())) == want


def test_vectors_of_other_lengths_are_candidates_too(spark):
    rows = [(0, [3, 1, 2]), (1, [9]), (2, [1, 1, 1, 50]), (3, []), (4, [-1, 0, 0]), (10, [5, 5])]
    frame = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = vector_search.nearest_vectors(frame, F.col("vec_id") % 10 == 0, k=4).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in got] == [
        (0, 1, 27), (0, 10, 20), (0, 2, 6), (0, 3, 0),
        (10, 1, 45), (10, 0, 20), (10, 2, 10), (10, 3, 0),
    ]


def test_secrets_are_told_from_other_codes_and_replaced(spark):
    # The codes below are made up for the test.
    rng = random.Random(1)
    code = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    secret = [(i, f'{prose(i, 20)} token = "{code()}" {prose(i, 5)}') for i in range(30)]
    other = [(100 + i, f"{prose(i, 20)} commit {code()} and {'abcdefghij' * 3}") for i in range(30)]
    docs = table(spark, secret + other + [(300, None), (301, "")])
    cleaned = {r["doc_id"]: r["text"] for r in secrets.redact(docs).collect()}
    assert len(cleaned) == 62 and all(secrets.REDACTED in cleaned[i] for i in range(30))
    assert all(cleaned[i] == t for i, t in other)


def test_rare_secrets_are_learnt_among_many_other_codes(spark):
    # The codes below are made up for the test.
    rng = random.Random(2)
    code = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    docs = table(spark, [(i, f'{"token =" if i < 5 else "commit"} "{code()}"') for i in range(1000)])
    described = secrets.describe(secrets.candidates(docs), secrets.dictionary(docs))
    judged = secrets.judge(described, secrets.label_by_rules(described), most_labelled=20)
    assert {r["doc_id"] for r in judged.where("probability >= 0.5").collect()} == set(range(5))


def test_keys_with_slashes_are_no_paths(spark):
    # The keys below are made up for the test.
    rng = random.Random(3)
    part = lambda n: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=n - 4)) + "7xQ2"
    keys = [(i, f'{prose(i, 20)} secret = "{part(12)}/{part(14)}/{part(12)}" {prose(i, 5)}') for i in range(20)]
    paths = [(100 + i, f"{prose(i, 20)} see /usr/share/{prose(i, 1)}/version2/python-tools/x86_64 {prose(i, 5)}") for i in range(20)]
    cleaned = {r["doc_id"]: r["text"] for r in secrets.redact(table(spark, keys + paths)).collect()}
    assert all(secrets.REDACTED in cleaned[i] for i in range(20)) and all(cleaned[i] == t for i, t in paths)


def test_keys_behind_long_names_and_short_passwords_are_found(spark):
    # The keys and passwords below are made up for the test.
    rng = random.Random(4)
    code = lambda n: "".join(rng.choices("0123456789abcdefXYZ", k=n - 2)) + "a1"
    rows = []
    for i in range(20):
        rows += [(3 * i, f"{prose(i, 9)} AWS_SECRET_ACCESS_KEY=", code(40) + "=="), (3 * i + 1, f"{prose(i, 9)} password='", code(9)), (3 * i + 2, f"{prose(i, 9)} api_key: ", code(16))]
    other = [(100, "max_tokens = 128000 and commit " + code(40)), (101, "password: please enter it")]
    docs = table(spark, [(i, f"{before}{key}' {prose(i, 3)}") for i, before, key in rows] + other)
    found = {(r["doc_id"], r["start"], r["candidate"]) for r in secrets.find_secrets(docs).where("is_secret").collect()}
    assert found == {(i, len(before), key) for i, before, key in rows}


def test_only_the_secret_itself_is_replaced(spark):
    # Made-up passwords, one of which is also part of a word.
    docs = table(spark, [(i, f"{prose(i, 9)} monkey1s password = monkey1 and password = monkey2") for i in range(20)] + [(100, "see /usr/share/doc/python/version2"), (0, "another text under one id")])
    cleaned = [(r["doc_id"], r["text"]) for r in secrets.redact(docs).collect()]
    assert (0, "another text under one id") in cleaned and len(cleaned) == 22
    assert sum(t.endswith(f"monkey1s password = {secrets.REDACTED} and password = {secrets.REDACTED}") for _, t in cleaned) == 20


def test_quality_scores_hold_on_unseen_documents(spark):
    docs = table(spark, [(i, prose(i, 60) + (" trash worthless" if i % 3 == 0 else " fine sound")) for i in range(300)] + [(900, None)])
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(200)], "doc_id bigint, label int")
    scored = quality_model.score_documents(docs, labels, rounds=1).where("doc_id between 200 and 299").collect()
    assert np.mean([r["good"] == (r["doc_id"] % 3 != 0) for r in scored]) > 0.95


def test_quality_words_of_a_small_source_count(spark):
    # Of 24,000 documents, 12 of a bad source hold a word that no labelled one does. All texts are of one length.
    rows = [(i, "sound text" if i % 2 else "trash text", "en", "good" if i % 2 else "bad") for i in range(24_000)]
    rows += [(30_000 + i, "roska text", "en", "bad") for i in range(12)] + [(40_000, "roska text", "en", None), (40_001, "other text", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id bigint, label int")
    scored = {r["doc_id"]: r["text_score"] for r in quality_model.score_documents(docs, labels, rounds=1).where("doc_id >= 40000").collect()}
    assert scored[40_000] < scored[40_001]


def test_calls_follow_what_they_use(spark):
    # A made-up conversation: call b uses a's result, c and d use each other's.
    call = lambda name, arguments: {"id": name, "name": "look", "arguments": arguments}
    rows = [
        (1, 0, "user", "hi", None, None),
        (1, 1, "assistant", None, [call("b", '{"q": "$result:a"}'), call("a", '{"q":"x"}'), call("c", '{"q":"$result:d"}'), call("d", '{"q":"$result:c"}')], None),
        (1, 2, "tool", "A", None, "a"),
        (1, 3, "tool", "B", None, "b"),
        (1, 4, "tool", "?", None, "zzz"),
    ]
    kinds = "conv_id bigint, turn bigint, role string, text string, calls array<struct<id:string,name:string,arguments:string>>, result_of string"
    tools = {"look": {"properties": {"q": {"type": "string"}}, "required": ["q"]}}
    lines = chat.format_conversations(spark.createDataFrame(rows, kinds), tools).orderBy("position").collect()
    assert [r["position"] for r in lines] == list(range(9))
    seen = [json.loads(r["line"]) for r in lines]
    assert all(chat.canonical(x) == r["line"] for x, r in zip(seen, lines))
    named = [x["call"]["id"] if "call" in x else x.get("result_of") for x in seen]
    assert named.index("a") < named.index("b")
    errors = {n: r["errors"] for n, r in zip(named, lines) if "call" in json.loads(r["line"])}
    assert errors["a"] == errors["b"] == [] and errors["c"]


@pytest.mark.parametrize("arguments, errors", [({"q": "x"}, 0), ({}, 1), ({"q": 3}, 1), ({"q": "x", "z": 1}, 1), ([], 1)])
def test_arguments_are_checked(arguments, errors):
    assert len(chat.argument_errors(arguments, {"properties": {"q": {"type": "string"}}, "required": ["q"]})) == errors


@pytest.mark.parametrize(
    "schema, value, errors",
    [
        ({"type": ["string", "null"]}, None, 0),
        ({"type": "null"}, 3, 1),
        ({"type": "integer"}, True, 1),
        ({"properties": {"a": {"type": "integer"}}, "required": ["a"]}, {}, 1),
        ({"properties": {"a": {"type": "integer"}}}, {"a": "x", "b": 1}, 2),
        ({"type": "array", "items": {"enum": [1, 2]}}, [1, 3, 3], 2),
        ({"type": "object"}, {"any": 1}, 0),
        ({"type": "some other kind"}, 1, 0),
    ],
)
def test_nested_arguments_are_checked(schema, value, errors):
    assert len(chat.argument_errors({"q": value}, {"properties": {"q": schema}})) == errors


def test_odd_arguments_give_errors_and_lines(spark):
    # Made-up calls: half a surrogate pair, endless nesting, numbers that JSON lacks, an unknown reference.
    arguments = ['{"q":"\\ud800"}', "[" * 100_000, '{"q":1e999}', '{"q":NaN}', None, '{"q":"$result:nowhere"}', '{"q":"fine"}']
    calls = [{"id": str(i), "name": "look", "arguments": a} for i, a in enumerate(arguments)]
    kinds = "conv_id bigint, turn bigint, role string, text string, calls array<struct<id:string,name:string,arguments:string>>, result_of string"
    rows = [(1, 0, "assistant", None, calls, None)] + [(1, 1, "tool", None, None, str(i)) for i in range(len(arguments))]
    found = chat.format_conversations(spark.createDataFrame(rows, kinds), {"look": {"properties": {"q": {"type": "string"}}}}).collect()
    errors = {json.loads(r["line"])["call"]["id"]: r["errors"] for r in found if '"call"' in r["line"]}
    wrong = ["arguments are no JSON"]
    assert errors == {"0": [], "1": wrong, "2": wrong, "3": wrong, "4": wrong, "5": ["refers to an unknown call"], "6": []}


def test_long_chains_of_calls_need_no_rounds(spark, monkeypatch):
    # A made-up conversation in which every call uses the one before; the last but one also waits for the last.
    n, rounds = 200, []
    monkeypatch.setattr(chat, "cut_lineage", lambda df: rounds.append(1) or df.checkpoint())
    needs = {i: [i - 1] for i in range(1, n)} | {n - 2: [n - 3, n - 1], n - 1: [0]}
    rows = [(1, str(i), i, 0, " ".join(f'"$result:{x}"' for x in needs.get(i, []))) for i in range(n)]
    found = chat.order_calls(spark.createDataFrame(rows, "conv_id int, call_id string, turn int, n int, arguments string"))
    place = {int(r["call_id"]): (r["after_turn"], r["level"], r["turn"]) for r in found.collect()}
    assert all(place[x] < place[i] for i, xs in needs.items() for x in xs) and len(rounds) < 10
