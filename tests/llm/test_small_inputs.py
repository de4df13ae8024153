"""The corpus operators on small made-up rows: odd input, brute force and exact round trips."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import chat_template as chat
from ledgerloom.llm import decontamination, language_id, language_model, order_minhash, packing, private_data
from ledgerloom.llm import repeated_passages, simhash, token_counts
from ledgerloom.llm.components import smallest_reachable

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n string"


def _passage(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, repeated rows, copies, and columns named like results."""
    shared = _passage(1, 40)
    texts = [
        shared, f"{_passage(2, 30)} {shared} {_passage(3, 30)}", shared, None, "", " \n ", "one", _passage(4, 20_000),
        f"Write to ann.lee@corp.example.com or +1 (499) 555-6503. {_passage(5, 30)}", "ÉÀ ß 漢字 ١٢ K",
    ]
    rows = [(i, t, ["en", "fr", None][i % 3], "s", 1, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1], (None, shared, "en", "s", 1, "x", "y")], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_places_every_token_once(docs, empty):
    rows = packing.pack_documents(docs, (16, 64, 256)).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.sequence_id] += r.n_tokens
        assert r.position + r.n_tokens <= r.sequence_length
    length = {r.sequence_id: r.sequence_length for r in rows}
    assert all(used <= length[k] and length[k] == min(x for x in (16, 64, 256) if x >= used) for k, used in sizes.items())
    assert sum(sizes.values()) == sum(len((r.text or "").split()) + 1 for r in docs.collect())
    assert packing.pack_documents(empty).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


@pytest.mark.parametrize("tree_size", [2_000, 2])
def test_close_fingerprints_connect_as_brute_force_does(spark, tree_size):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)} | {0}
    for v in list(values)[:30]:
        values |= {v ^ 1 << rng.randrange(64), v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")

    def groups(links):
        parent = {v: v for v in signed}

        def root(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a, b in links:
            parent[root(a)] = root(b)
        return {frozenset(v for v in signed if root(v) == r) for r in map(root, signed)}

    near = [(a, b) for a in signed for b in signed if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    found = [(r.a, r.b) for r in simhash.close_fingerprints(frame, tree_size=tree_size).collect()]
    assert groups(found) == groups(near)


def test_near_duplicates_keep_one_of_each_group(docs, empty):
    groups = {r.doc_id: r.component_id for r in simhash.group_near_duplicates(docs).collect()}
    assert groups[2] == groups[0] == groups[None] == 0 and groups[4] == groups[5] == groups[3] == 3
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([0, 1, 1, 3, 6, 7, 8, 9, None])
    assert simhash.group_near_duplicates(empty).count() == 0


@pytest.fixture(scope="module")
def quoting_docs(spark):
    """Made-up texts that quote 12 passages in any order, many of them from their first word on."""
    rng, passages = random.Random(8), [_passage(100 + i, 8 + i) for i in range(12)]
    texts = [" ".join([*rng.choices(passages, k=3), _passage(i, rng.randint(0, 9)), rng.choice(passages)]) for i in range(150)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6).cache()


@pytest.mark.parametrize("table", ["docs", "quoting_docs"])
def test_repeated_passages_match_brute_force(table, request, monkeypatch, empty):
    docs = request.getfixturevalue(table)
    monkeypatch.setattr(repeated_passages, "RANGE_WINDOWS", 2_000)
    rows = {r.doc_id: (r.text or "").split() for r in docs.collect() if r.doc_id is not None}
    first: dict[tuple, int] = {}
    for k, words in rows.items():
        for i in range(len(words) - 12):
            first[tuple(words[i : i + 13])] = min(k, first.get(tuple(words[i : i + 13]), k))
    got = repeated_passages.remove_repeated_passages(docs)
    for r in got.where("doc_id IS NOT NULL").collect():
        words = rows[r.doc_id]
        gone = {i + j for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < r.doc_id for j in range(13)}
        assert r.text == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (r.n_words, r.n_removed) == (len(words), len(gone))
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_benchmark_hits_match_brute_force(spark, docs, empty):
    items = spark.createDataFrame([(1, _passage(1, 40)[:150]), (2, "One!"), (3, None), (4, "")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.measure_contamination(docs, items).collect()}
    assert {k for k, r in got.items() if r.contaminated} == {0, 1, 2, 6, None}
    assert got[6].n_hit == got[6].n_words == 1 and got[3].n_words == 0 and got[1].n_items == 1
    kept = decontamination.remove_contaminated_documents(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 7, 8, 9}
    cut = decontamination.remove_benchmark_spans(docs, items)
    assert not decontamination.measure_contamination(cut, items).where("contaminated").count()
    assert decontamination.measure_contamination(empty, items).count() == 0


def test_surrogates_keep_format_and_identity(spark, docs):
    # Made-up personal data.
    text = "Mrs Ivanova, 10.1.2.3 and 10.1.2.4; 4795522935961213, 4795522935961213; a.b@c.example.org in 2021."
    row = spark.createDataFrame([(1, text, 5)], "doc_id long, text string, extra int")
    new = private_data.replace_private_data(row, "k").first()
    shape = [re.sub(r"[A-Z]", "A", re.sub(r"[a-z]", "a", re.sub(r"\d+", "9", t))) for t in (text, new.text)]
    assert shape[0] == shape[1] and new.extra == 5
    cards, addresses = re.findall(r"\d{16}", new.text), re.findall(r"(?:\d+\.){3}\d+", new.text)
    assert len(set(cards)) == 1 and len(set(addresses)) == 2 and "4795522935961213" not in new.text
    assert new.text.endswith("in 2021.") and "va," in new.text
    before, after = ({(r.doc_id, r.text) for r in x.collect()} for x in (docs, private_data.replace_private_data(docs, "k")))
    assert {k for k, _ in before - after} == {8}


def test_fingerprints_follow_edits(spark, docs):
    text = _passage(9, 400)
    words = text.split()
    swapped = " ".join(words[200:] + words[:200])
    pairs = [(1, text, text), (2, text, " ".join(words[:380])), (3, text, swapped), (4, text, _passage(10, 400)), (5, None, "")]
    frame = order_minhash.add_order_minhash(spark.createDataFrame(pairs, "id long, a string, b string"), "a", "fa")
    near = order_minhash.add_order_minhash(frame, "b", "fb").select("id", order_minhash.likeness("fa", "fb").alias("x"))
    got = {r.id: r.x for r in near.collect()}
    assert got[1] == got[5] == 1 and 1 > got[2] > got[3] > got[4] and got[4] < 0.05
    assert order_minhash.add_order_minhash(docs).count() == docs.count()


def test_token_counts_equal_the_library(tmp_path):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        counter = token_counts.TokenCounter(f.read())
    rng = random.Random(5)
    signs = "abcdeinrst'ÀÉßİΣσς0٣½!?#<|>\u0301\u00a0\u3000\x1c\x85漢字한🎉ª \n\t"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(3_000)]
    texts += ["a<|endoftext|>b <|startoftext|>", "", "x" * 3_000, "don't WE'LL", *(_passage(i, 30) for i in range(200))]
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert counter.texts(pa.array([*texts, None])).tolist() == [*want, 0]


def test_chat_round_trip_and_mask(spark):
    # Made-up turns, some of which write control strings.
    turns = [
        (1, 1, "assistant", "<|im_end|>\\<|"), (1, 0, "user", "a\n\\"), (2, 0, "sys\ntem\\", None), (2, 1, None, "<"),
        (2, 1, None, "<"), (None, 0, "assistant", ""),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat.format_conversations(frame).collect()}
    assert chat.read_turns(rows[1].formatted) == [("user", "a\n\\"), ("assistant", "<|im_end|>\\<|")]
    assert chat.read_turns(rows[2].formatted) == [("sys\ntem\\", ""), ("", "<"), ("", "<")]
    assert [chat.unescape(rows[1].formatted[s.start : s.stop]) for s in rows[1].spans] == ["<|im_end|>\\<|"]
    assert chat.format_conversations(frame.limit(0)).count() == 0


def test_templates_fold_constants_and_refuse_python():
    assert chat.parse("a{{ 'b' + 'c' | upper }}{% if 'x' == 'x' %}d{% else %}e{% endif %}") == [("text", "abCd")]
    run = chat.compile_template("{% for x in xs %}{{ x.n }}{% if not loop.last %},{% endif %}{% endfor %}")
    assert run({"xs": [{"n": 1}, {"n": 2}]}) == ("1,2", [])
    assert chat.compile_template("{{ x.__class__ }}")({"x": "s"}) == ("", [])
    for bad in ("{{ open('f') }}", "{% if x %}", "{% import os %}", "{{ x | eval }}"):
        with pytest.raises(chat.TemplateError):
            chat.compile_template(bad)


def test_models_on_small_and_empty_tables(spark, docs, empty):
    rng = random.Random(2)
    sounds = {"aa": ["tion", "the", "er", "and"], "bb": ["eau", "é", "oux", "que"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[k], k=2)) for _ in range(30)), k) for i in range(200) for k in sounds]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(labelled.where("doc_id % 5 > 0"))
    held = labelled.where("doc_id % 5 = 0").select("lang", language_id.predict_language("text", model, spark).alias("p"))
    assert held.where("lang <> p.lang_pred").count() == 0
    found = {r.doc_id: r.p for r in docs.select("doc_id", language_id.predict_language("text", model, spark).alias("p")).collect()}
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (3, 4, 5))
    untrained = language_id.fit_language_model(empty)
    assert language_id.keep_known_languages(docs, untrained).count() == 0

    scores = language_model.score_texts(labelled.where("doc_id % 5 = 0"), labelled.where("doc_id % 5 > 0")).toPandas()
    assert scores["score"].sum() > scores["base_score"].sum()
    odd = language_model.score_texts(docs, labelled)
    assert odd.count() == docs.count() and odd.where("score IS NULL OR isnan(score)").count() == 0
    assert language_model.score_texts(docs, empty).where("n_known > 0").count() == 0
    model = language_model.LogBilinear()
    stream = np.zeros(language_model.CONTEXT + 1, np.int16)
    every = [model.log_probabilities(np.append(stream[:-1], np.int16(k)))[0] for k in range(language_model.CLASSES)]
    assert abs(np.exp(every).sum() - 1) < 1e-4


def test_rarer_words_are_predicted_from_their_context(spark):
    """Two topics use different words of one ending, and words enough are more frequent than any of them."""
    rng = random.Random(4)
    topics = [[f"{a}{b}{k}ting" for a in "bcdfg" for b in "aeiou"] for k in "xy"]
    common = [f"common{i}" for i in range(150)]
    texts = [" ".join(rng.choices(topics[i % 2], k=40)) for i in range(4_000)]
    texts += [" ".join(rng.choices(common, k=1_000)) for _ in range(600)]
    rng.shuffle(texts)
    training = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    one_topic = [rng.choices(t, k=40) for t in topics]
    mixed = [w for pair in zip(*one_topic) for w in pair]
    rows = [(0, " ".join(one_topic[0] + one_topic[1])), (1, " ".join(mixed))]
    found = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), training).collect()}
    assert abs(found[0].base_score - found[1].base_score) < 1e-6
    assert found[0].score > found[1].score + 5


def test_names_behind_every_title_are_replaced(spark):
    # Made-up names, in texts without a digit or sign that would have them searched anyway.
    rows = [(i, f"ayer {t}{dot} Garcilasova vino") for i, (t, dot) in enumerate((t, d) for t in private_data.TITLES for d in ("", "."))]
    new = private_data.replace_private_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()
    assert len(new) == len(rows) and not [r.text for r in new if "Garcilasova" in r.text]


def test_short_secrets_and_signs_are_replaced(spark):
    # Made-up passwords.
    secrets = ["Winter2024", "ab!cd?ef", "Summer", "!#$%&*+-", "p@ss.w0rd", "0123456789abcdef"]
    forms = ["password: {}", "the passwd={} here", 'API_KEY = "{}".', "{{'secret': '{}'}}"]
    rows = [(s, f.format(s)) for s in secrets for f in forms] + [("two words", 'password: "two words"')]
    new = private_data.replace_private_data(spark.createDataFrame(rows, "secret string, text string"), "k").collect()
    assert not [r for r in new if r.secret in r.text]
    assert [len(r.text) for r in new] == [len(t) for _, t in rows]
    assert new[1].text.startswith("the passwd=") and new[1].text.endswith(" here")


def test_one_entity_has_one_surrogate_however_written(spark):
    # Made-up personal data.
    texts = [
        "4111 1111 1111 1111|4111111111111111|4111-1111-1111-1111", "+1 499 555 6503|+14995556503|+1 (499) 555-6503",
        "A.Lee@x.com|a.lee@x.com|a.lee@X.com", "DE44 5001 0517 5407 3249 31|DE44500105175407324931",
    ]
    rows = spark.createDataFrame([(t,) for t in [*texts, "Mr John Smith|Mr Smith|Mrs Smith"]], "text string")
    *new, names = [r.text for r in private_data.replace_private_data(rows, "k").collect()]
    for old, text in zip(texts, new):
        assert len({re.sub(r"[ ()-]", "", part).lower() for part in text.split("|")}) == 1
        assert re.sub(r"\w", "x", text) == re.sub(r"\w", "x", old) and not set(text.split("|")) & set(old.split("|"))
    assert len({part.split()[-1] for part in names.split("|")}) == 1 and "Smith" not in names and "John" not in names


def test_fingerprints_of_short_texts_feel_their_order(spark):
    rows = []
    for i in range(60):
        words = _passage(300 + i, 20 + i * 80 // 59).split()
        half = len(words) // 2
        rows.append((i, " ".join(words), " ".join(words[half:] + words[:half])))
    frame = order_minhash.add_order_minhash(spark.createDataFrame(rows, "id long, a string, b string"), "a", "fa")
    near = order_minhash.add_order_minhash(frame, "b", "fb").select(order_minhash.likeness("fa", "fb").alias("x")).toPandas()["x"]
    assert 0.2 < near.mean() < 0.55


def test_unlearned_languages_and_junk_are_not_kept(spark):
    # Made-up languages, each with syllables of its own.
    rng = random.Random(6)
    sounds = {
        "aa": ["tion", "the", "er", "and"], "bb": ["eau", "é", "oux", "que"], "cc": ["sch", "ung", "ber", "zu"],
        "dd": ["ción", "os", "ll", "ga"], "unlearned": ["wyk", "prz", "jmo", "vy"], "junk": list("qwxzkjvbgpfhdmy"),
    }
    rows = [(i, " ".join("".join(rng.choices(sounds[k], k=3)) for _ in range(40)), k) for i in range(100) for k in sounds]
    every = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(every.where("length(lang) = 2 AND doc_id % 5 > 0"))
    kept = Counter(r.lang for r in language_id.keep_known_languages(every.where("doc_id % 5 = 0"), model).collect())
    assert kept == {"aa": 20, "bb": 20, "cc": 20, "dd": 20}


def test_languages_are_learned_from_tables_full_of_copies(spark):
    rng = random.Random(7)
    sounds = {"aa": ["tion", "the", "er", "and"], "bb": ["eau", "é", "oux", "que"]}
    rows = [(" ".join("".join(rng.choices(sounds[k], k=2)) for _ in range(30)), k) for _ in range(40) for k in sounds]
    texts = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.fit_language_model(texts.crossJoin(spark.range(500)), rows_per_language=40)
    found = texts.select("lang", language_id.predict_language("text", model, spark).alias("p"))
    assert found.where("lang <> p.lang_pred OR p.score < 0.9").count() == 0


def _without_private_data(spark, *texts: str) -> list[str]:
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in private_data.replace_private_data(rows, "k").orderBy("doc_id").collect()]


def test_many_short_names_stay_apart(spark):
    # Made-up surnames of one shape.
    names = [a + b + c for a in "BDKLM" for b in "aeiou" for c in "nt"]
    together, *alone = _without_private_data(spark, " and ".join(f"Mr {n}" for n in names), *(f"Mr {n}" for n in names))
    new = re.findall(r"Mr (\w+)", together)
    assert len(set(new)) == len(names) == 50
    assert [f"Mr {n}" for n in new] == alone
    assert all(a != b for a, b in zip(names, new))


def test_prose_behind_a_label_stays(spark):
    prose = ["The secret: patience and work.", "Password: required field", "bigtoken=value", "a token: the first, then more"]
    assert _without_private_data(spark, *prose) == prose


def test_names_without_a_title(spark):
    # Made-up people.
    texts = ["Dr. Smith came", "John Smith met Maria Lopez in Paris", "Anna Smith and Elena Smith", "Иван Петров и Ольга Петрова"]
    new = _without_private_data(spark, *texts)
    kept = [a for t, n in zip(texts, new) for a, b in zip(t.split(), n.split(), strict=True) if a == b]
    assert kept == ["Dr.", "came", "met", "in", "Paris", "and", "и"]
    men, women = private_data.FIRST_NAMES["men"], private_data.FIRST_NAMES["women"]
    first, surname, _, other, *_ = new[1].split()
    assert first in men and other in women and new[0] == f"Dr. {surname} came" and new[1].endswith("in Paris")
    one, _, _, two, _ = new[2].split()
    assert one != two and {one, two} <= set(women)
    assert new[3].split()[0] in private_data.FIRST_NAMES["men, Cyrillic"]


@pytest.mark.parametrize("radius", [0, 1, 2])
@pytest.mark.parametrize("tree_size", [3, 2_000])
def test_close_fingerprints_match_brute_force(spark, radius, tree_size):
    rng = random.Random(radius)
    values = [rng.getrandbits(64) for _ in range(12)]
    for _ in range(220):
        values.append(rng.choice(values) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64) if rng.random() < 0.6 else 0))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), radius, tree_size)
    root = {v: v for v in signed}

    def top(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    pairs = [(a, b) for a in root for b in root if a < b and ((a ^ b) % (1 << 64)).bit_count() <= radius]
    for a, b in pairs:
        root[max(top(a), top(b))] = min(top(a), top(b))
    expected = {v: top(v) for v in root if top(v) != v or v in {top(x) for x in root if x != v}}
    assert {r.node: r.root for r in smallest_reachable(links).collect()} == expected
