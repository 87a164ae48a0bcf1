"""Each corpus operator against a plain definition, on small rows that the tests build."""

import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playlens.llm import (
    cotraining,
    exact_duplicates,
    language_spans,
    near_duplicates,
    page_text,
    rule_outliers,
    secret_scan,
    sequence_packing,
    source_mixing,
    token_files,
)
from playlens.llm.components import components
from playlens.llm.tokens import TextEncoder, encoder, tokenizer_file

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string, size int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(spark, texts, start=0):
    """Documents with extra columns whose names clash with those that operators use."""
    rows = [(start + k, text, "en", f"s{k % 3}", len(text or ""), "x", "y", 1) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd ones, copies, near copies that differ in case or a few words, and a long one."""
    base = prose(1, 120).split()
    near = [" ".join(base[:k] + ["other"] + base[k + 1:]) for k in (3, 40, 77)]
    far = " ".join(word if k % 9 else "changed" for k, word in enumerate(base))
    return [
        None, "", " \n\t", "one", "one", "ONE", "a b c d", "a b c d e", " ".join(base), " ".join(base).upper(), *near, far,
        prose(2), prose(2), prose(3, 5000), "é ü 中文 テスト", "x y\x1cz  w", "line\nline\nline\n", "same " * 40,
    ]


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_match_brute_force(spark, texts):
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(corpus(spark, texts)).collect()}
    sets = [shingles(text) for text in texts]
    reach = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if one and two and 100 * len(one & two) >= 75 * len(one | two):
                    reach[a] = reach[b] = min(reach[a], reach[b])
    assert [found[k]["component_id"] for k in range(len(texts))] == reach
    assert [found[k]["n_shingles"] for k in range(len(texts))] == [len(each) for each in sets]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.values())


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 140)}}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates_keep_one_row_of_each_text(spark, texts, keep):
    docs = corpus(spark, texts).repartition(7)
    found = exact_duplicates.exact_duplicates(docs.union(docs), keep, fan_in=2).collect()
    choose = min if keep == "smallest" else max
    for row in found:
        same = [k for k, text in enumerate(texts) if (text or "") == (texts[row["doc_id"]] or "")]
        assert (row["keep_id"], row["group_size"]) == (choose(same), 2 * len(same))
    assert sum(row["kept"] for row in found) == len({text or "" for text in texts})
    left = exact_duplicates.drop_exact_duplicates(docs.union(docs), keep)
    assert left.columns == docs.columns and left.count() == len({text or "" for text in texts})


def test_mixing_keeps_every_document_and_the_pass_limit(spark):
    docs = corpus(spark, [prose(k, 50) for k in range(600)]).selectExpr(
        "* except (source)", "case when doc_id < 400 then 'big' when doc_id < 599 then 'small' end source"
    )
    mixed = source_mixing.mix_sources(docs, max_passes=1.5, blocks=4).selectExpr("document.*", "block", "pass")
    rows = mixed.collect()
    assert {r["doc_id"] for r in rows} == set(range(600))
    assert {r["block"] for r in rows} == {0, 1, 2, 3}
    assert len(rows) <= 1.5 * 600 + 10


def test_mixing_exponent_reaches_its_entropy(spark):
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    found = source_mixing.mixing_exponent(shares, entropy=1.0)
    raw = np.array([0.7, 0.2, 0.1]) ** found
    weights = raw / raw.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(1.0, abs=1e-6)


def test_languages_and_spans(spark):
    one, two = "the cat and the dog sat on the mat ", "der hund und die katze sind nicht hier "
    rows = [(k, (one, two)[k % 2] * 5, ("en", "de")[k % 2]) for k in range(40)]
    model = language_spans.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    lang, score, spans = model.label(one * 6 + two * 4)
    assert lang == "en" and 0 < score < 1 and [name for *_, name in spans] == ["en", "de"]
    for nothing in (None, "", "12 34 !"):
        assert model.label(nothing) == ("und", 0.0, [])


def test_texts_without_labels_and_in_several_languages_stay(spark):
    own = {
        "en": "the cat and the dog sat on the mat ", "de": "der hund und die katze sind nicht hier ",
        "fr": "le chien est avec les chats dans une maison ",
    }
    rows = [(k, own[lang] * 5, lang) for k, lang in enumerate([*own] * 10)]
    rows += [(100, "".join(text * 6 for text in own.values()), None), (101, "12 34 !", "en"), (102, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for given in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        kept = {r["doc_id"] for r in language_spans.drop_unknown_languages(given).collect()}
        assert kept == {*range(30), 100}


def test_best_path_matches_every_possible_one():
    rng = np.random.default_rng(3)
    model = language_spans.LanguageModel(["a", "b"], np.zeros((1, 2)), np.ones((1, 2), bool))
    for _ in range(50):
        scores = rng.normal(0, 3, (8, 2))
        worth = lambda path: scores[np.arange(8), path].sum() - 4.0 * (np.diff(path) != 0).sum()
        best = max(worth(np.array([k >> i & 1 for i in range(8)])) for k in range(256))
        assert worth(model.path(scores, 4.0)) == pytest.approx(best)


def test_rule_counts_match_their_definition(texts):
    for text in texts:
        words = WORD.findall(text or "")
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        again = {k + i for k, run in enumerate(runs) if runs.count(run) > 1 for i in range(5)} if len(words) < 500 else set()
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert rule_outliers.rule_counts(text)[:5] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)
        )


def test_outliers_without_labels_keep_what_the_rules_pass(spark, texts):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = rule_outliers.rule_outliers(corpus(spark, texts), labels).collect()
    assert len(rows) == len(texts) and all(r["kept"] != r["base_failed"] for r in rows)


def test_cotraining_tells_held_out_documents(spark):
    # Made-up junk and prose.
    good = [prose(k) for k in range(150)]
    bad = [" ".join(f"{word}$$$ junkword" for word in prose(k, 40).split()) for k in range(150, 300)]
    docs = corpus(spark, [*good, *bad])
    labels = spark.createDataFrame([(k, int(k < 150), 0) for k in range(0, 300, 2)], "doc_id long, quality int, toxic int")
    found = {r["doc_id"]: r["kept"] for r in cotraining.cotrained_scores(docs, labels).collect()}
    assert np.mean([found[k] == (k < 150) for k in range(1, 300, 2)]) > 0.95


def test_packing_is_a_round_trip(spark, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    placed = sequence_packing.pack_documents(corpus(spark, texts), path, capacity=256)
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in sequence_packing.packed_sequences(placed).collect()}
    whole = Tokenizer.from_file(path)
    found = {k: [] for k in range(len(texts))}
    for row in placed.orderBy("doc_id", "piece").collect():
        found[row["doc_id"]] += sequences[row["sequence_id"]][row["offset"]:row["offset"] + row["length"]].tolist()
    assert found == {k: [*whole.encode(text or "", add_special_tokens=False).ids, 0] for k, text in enumerate(texts)}
    total = sum(map(len, found.values()))
    assert all(len(ids) <= 256 for ids in sequences.values()) and len(sequences) <= math.ceil(total / 256) + 1


def test_bound_never_exceeds_the_packing():
    rng = np.random.default_rng(5)
    for _ in range(100):
        lengths = rng.integers(1, 65, rng.integers(1, 60))
        sequence, offset, held = sequence_packing.best_fit(lengths, 64)
        assert held.max() <= 64 and sequence_packing.sequences_needed(lengths, 64) <= len(held)
    assert sequence_packing.sequences_needed(np.array([33] * 10), 64) == 10


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cut_texts_encode_like_whole_ones(texts, name):
    whole = Tokenizer.from_file(tokenizer_file(name))
    odd = ["it's  IT'S\n\n x", "été cafés", "\n \n x", "abcд 12,5", " lead", "trail  ", "a​b ßS"]
    for text, ids in zip([*texts, *odd], encoder(tokenizer_file(name)).encode([*texts, *odd])):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_token_memory_holds_no_long_pieces():
    own = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    long = ["short words\xa0" * 50, "文" * 500, "short words"]
    first = own.encode(long)
    assert set(own.known) == {"short", " words"}
    assert own.encode(long) == first == [
        np.array(own.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes() for text in long
    ]


def test_token_table_is_a_round_trip(spark, texts, workdir):
    path, table = tokenizer_file("word_bpe_49k.json"), os.path.join(workdir, "tokens")
    token_files.write_token_table(corpus(spark, texts), path, table)
    start = 0
    for row, text in zip(token_files.read_token_table(spark, table).orderBy("doc_id").collect(), texts):
        ids = np.frombuffer(encoder(path).encode([text])[0] + b"\x01\0\0\0", "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_document_ids(spark, table, 16)[0].tolist()[-1] == 1
    for bits in (3, 16, 17):
        ids = np.arange(50) % (1 << bits)
        assert token_files.unpack_ids(token_files.pack_ids(ids, bits), bits, 7, 31).tolist() == ids[7:31].tolist()


def test_secrets_and_passed_on_constants():
    # Made-up credentials.
    text = 'k = "x7Qp2mZr9Lw4"\napi_secret = k\nname: "plain words"\ntoken: token: abcdef\nAKIA' + "B2" * 8 + " " + "0af3" * 6
    plain, spans = secret_scan.secret_spans(text)
    assert [text[a:b] for a, _, b in plain] == ["AKIA" + "B2" * 8, "0af3" * 6]
    assert "x7Qp2mZr9Lw4" in [text[a:b] for a, kind, b in spans if kind == 3]
    assert secret_scan.secret_spans(None) == ([], [])
    assert secret_scan.mask_secrets('Password="hunter22x"') == '[secret]"'


@pytest.mark.parametrize("secret", ["hunter2x$Kq9!zz", 'abcdef\\"gh', "correct horse battery"])
def test_whole_assigned_literals_are_found(secret):
    # Made-up credentials.
    text = f'password = "{secret}", next'
    assert secret in [text[a:b] for a, _, b in secret_scan.secret_spans(text)[1]]
    assert secret_scan.mask_secrets(text) == '[secret]", next'
    assert secret_scan.mask_secrets("note: token=abcdef$Kq9!zz done") == "note: [secret] done"


def test_page_text_with_and_without_an_article(spark):
    marked = (
        "<nav>Menu</nav><article><h1>A &amp; B</h1><p>One<b>two</b> \n three<br>four<div class='comments'><p>no</p></div>"
        "<script>var t='</p>';</script><p>Last</article><footer>end</footer>"
    )
    notice = "this site keeps some data about you and your visits here"
    rows = [(1, "http://a.example/1", marked), (2, "http://a.example/2", None)]
    rows += [(k, f"http://b.example/{k}", f"<div>{notice}</div><div>page number {k} says {prose(k, 12)}</div>") for k in range(3, 9)]
    found = {r["page_id"]: r for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1]["text"] == "A & B\nOnetwo three four\nLast" and found[1]["n_chars"] == 28
    assert found[2]["text"] == "" and found[2]["n_chars"] == 0
    assert all(found[k]["text"] == f"page number {k} says {prose(k, 12)}" for k in range(3, 9))


@pytest.mark.parametrize("html", [
    '<div class="layout has-sidebar"><article>A text</article></div>',
    '<article class="post comments-open">A text</article>',
    '<main class="post social">A text</main><p>more</p>',
    '<section class="widget"><h1>B</h1><article>A text</article></section><p>more</p>',
    '<main><article class="share">A text<article class="comment">no</article></article></main>',
    '<article>A text</article><div class="comments"><article>a long comment on it</article></div>',
])
def test_names_do_not_hide_the_article(html):
    assert page_text.page_blocks(html) == (["A text"], True)


def test_copies_of_a_page_keep_their_article(spark):
    notice = "this site keeps some data about you and your visits here"
    page = "<div>{}</div><div>{}</div>".format
    same, near = prose(1, 60), prose(2, 60)
    texts = [same] * 4 + [f"{near} seen {k} times" for k in range(4)] + [prose(k, 30) for k in range(3, 6)]
    rows = [(k, f"http://{host}.example/{k}", page(notice, text) if host == "a" else page("", text)) for host in "ab" for k, text in enumerate(texts)]
    rows = [row for row in rows if "a.example" in row[1] or row[0] < 8]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows) and all(r["text"] == texts[r["page_id"]] for r in found)


def test_marked_articles_lose_blocks_that_most_articles_of_the_host_hold(spark):
    notice = "Subscribe to our weekly letter and never miss one of our new stories again"
    quote = "this passage is quoted by a few of the articles on the host but not by most"
    texts = {k: [prose(k, 40), *([quote] if k < 4 else []), "Sources"] for k in range(10)}
    # Copies of one article, near and exact, are no evidence against their text.
    texts |= {k: [prose(50, 40), prose(51, 40), f"seen {k // 2} times"] for k in range(10, 16)}
    rows = [
        (k, f"http://{'a' if k < 10 else 'b'}.example/{k}", "<article>" + "".join(f"<p>{b}</p>" for b in [*own, *([notice] if k < 10 else [])]) + "</article>")
        for k, own in texts.items()
    ]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {k: "\n".join(own) for k, own in texts.items()}


def test_articles_that_share_no_blocks_leave_hardly_any_stretches_on_disk(spark, monkeypatch):
    rows_of, stored = {}, page_text.stored

    def counted(df, purpose):
        table = stored(df, purpose)
        rows_of[purpose] = rows_of.get(purpose, 0) + table.count()
        return table

    monkeypatch.setattr(page_text, "stored", counted)
    rows = [(k, f"http://a.example/{k}", f"<article><p>{prose(k, 400)}</p></article>") for k in range(20)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {k: prose(k, 400) for k in range(20)}
    # The articles have 1000 stretches.
    assert rows_of.pop("page-blocks") == 20 and sum(rows_of.values()) < 100


def test_empty_tables_give_empty_results(spark):
    docs = corpus(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = language_spans.fit_languages(docs)
    for result in (
        near_duplicates.near_duplicates(docs), exact_duplicates.exact_duplicates(docs), cotraining.cotrained_scores(docs, labels),
        source_mixing.mix_sources(docs, max_passes=2.0), language_spans.label_languages(docs, model),
        rule_outliers.rule_outliers(docs, labels), secret_scan.find_secrets(docs),
        sequence_packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json")),
        page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ):
        assert result.count() == 0


SECRET = "x7Qp2mZr9Lw4Tt"  # made up for these tests


@pytest.mark.parametrize("text,found", [
    (f'auth_key: str = "{SECRET}"', SECRET), (f'const signingKey: string = "{SECRET}";', SECRET),
    (f'key: Optional[str] = "{SECRET}"', SECRET), (f'db_pass = """{SECRET}"""', SECRET), (f'signingKey = b"{SECRET}"', SECRET),
    ('db_pass = "ab\\"x7Qp2mZr9Lw4"', 'ab\\"x7Qp2mZr9Lw4'), (f"<db_pass>{SECRET}</db_pass>", SECRET),
    (f'client_pwd = k\nn = 1\nk = "{SECRET}"', SECRET), (f'client_pwd = j\nj = k\nk = "{SECRET}"', SECRET),
    ('auth_key = "x7Qp2mZr" + "9Lw4TtKk"', 'x7Qp2mZr" + "9Lw4TtKk'), ("part." * 30 + f"auth_key = '{SECRET}'", SECRET),
])
def test_literals_of_source_and_configuration_syntax(text, found):
    assert [text[a:b] for a, b in secret_scan.literal_spans(text)] == [found]


def test_plain_secrets_match_their_wording():
    """The spans of the plain patterns against a scan that is written from their description."""
    rng = random.Random(6)
    pieces = ["password", "API_key", "Token", "=", ": ", "'", '"', " ", "abc", "Zz9+/", "AKIA", "B2C3D4E5F6", "0af3", "deadbeef12", "\n", "é"]
    for _ in range(300):
        text = "".join(rng.choices(pieces, k=25))
        spans = []
        at = 0
        while at < len(text):
            head = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?", re.I | re.A).match(text, at)
            end = head.end() if head else at
            while head and end < len(text) and (text[end] in "+/_.=-" or text[end].isascii() and text[end].isalnum()):
                end += 1
            if head and end > head.end():
                spans += [(at, 0, end)] * (end - head.end() >= 6)
                at = end
            else:
                at += 1
        for kind, pattern, least in ((1, "AKIA[A-Z0-9]+", 20), (2, "[0-9a-f]+", 24)):
            spans += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
        assert secret_scan.secret_spans(text)[0] == sorted(spans)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_special_tokens_in_a_text_get_their_ids(name):
    path = tokenizer_file(name)
    whole, own = Tokenizer.from_file(path), TextEncoder(path)
    texts = ["a<|endoftext|>b", "one <|endoftext|> two", "<|endoftext|><|endoftext|>\n", "x <|endoftext| y", " <|startoftext|>end"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in own.encode(texts)] == [
        whole.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_scripts_rule_out_languages(spark):
    rows = [("en", "the cat and the dog sat on the mat "), ("ru", "кошка и собака сидят здесь на полу ")] * 5
    model = language_spans.fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    mixed = rows[0][1] * 10 + "кошка и собака сидят " + rows[0][1] * 10
    assert [lang for _, _, lang in model.label(mixed)[2]] == ["en", "ru", "en"]
    assert model.label("\U000323af\U00031350")[0] != language_spans.UNKNOWN  # rare ideographs are letters too


def test_exact_duplicates_keep_columns_with_clashing_names(spark):
    rows = [(1, "a", "x", 5), (2, "a", "y", 6), (3, None, "z", 7)]
    kept = exact_duplicates.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, _digest string, _id int"))
    assert sorted(map(tuple, kept.collect())) == [(1, "a", "x", 5), (3, None, "z", 7)]


def test_large_groups_of_near_duplicates_in_blocks(spark, monkeypatch):
    """Two families that share a key, more texts than a block holds, and a text that only one member is near to."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 4)
    base = prose(11, 100).split()
    family = [base[:k] + ["w" + str(k)] + base[k + 1:] for k in range(0, 100, 3)]
    drift = [base[:92 - 4 * k] + prose(50 + k, 4 * k + 4).split() for k in range(12)]
    texts = [" ".join(words) for words in (*family, *drift, prose(12).split())]
    sets = [shingles(text) for text in texts]
    reach = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if 100 * len(one & two) >= 75 * len(one | two):
                    reach[a] = reach[b] = min(reach[a], reach[b])
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(corpus(spark, texts)).collect()}
    assert [found[k] for k in range(len(texts))] == reach


def test_a_large_group_of_copies_needs_few_rows(spark):
    members = spark.range(80_000).selectExpr("id as doc_id", "7L as key", "80000L as texts")
    groups = near_duplicates.own_blocks(members)
    assert groups.count() == 160_000
    assert groups.groupBy("group").count().agg(F.max("count")).first()[0] < 2 * near_duplicates.BLOCK_TEXTS
    # Both deals together connect all blocks, so nothing is left for the second round.
    connected = members.select(F.col("doc_id").alias("node"), F.lit(0).cast("long").alias("component"))
    assert near_duplicates.open_blocks(members, connected).count() == 0
    # One text apart from the rest meets all of them, and they don't meet each other.
    apart = connected.where("node <> 5")
    assert near_duplicates.open_blocks(members, apart).count() == 80_000 - 1 + 157


def test_each_block_and_stretch_has_the_target_mixture(spark):
    docs = corpus(spark, [prose(k, 50) for k in range(1200)]).selectExpr(
        "* except (source)", "case when doc_id < 900 then 'big' when doc_id < 1199 then 'small' end source"
    )
    mixed = source_mixing.mix_sources(docs, max_passes=1.5, blocks=6).selectExpr("document.source", "block", "weight").collect()
    weights = {r["source"]: r["weight"] for r in mixed}
    rows = len(mixed)
    for source in ("big", "small"):
        # All documents are equally long, so documents stand for tokens.
        held = np.bincount([r["block"] for r in mixed if r["source"] == source], minlength=6)
        assert np.abs(held - weights[source] * rows / 6).max() <= 3
    spark_order = [r["source"] for r in source_mixing.mixed_documents(docs).collect()]
    for start in range(0, len(spark_order) - 400, 100):
        assert spark_order[start:start + 400].count("small") / 400 == pytest.approx(weights["small"], abs=0.08)


def packed_rows(spark, lengths, capacity, in_order):
    rows = spark.createDataFrame([(k, n) for k, n in enumerate(lengths)], "row long, length long")
    found = {}
    for r in sequence_packing.pack(rows, capacity, in_order).collect():
        found.setdefault(r["sequence_id"], []).append((r["offset"], r["row"]))
    for own in found.values():
        ends = np.cumsum([0, *(lengths[row] for _, row in sorted(own))])
        assert [offset for offset, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= capacity
    assert sorted(row for own in found.values() for _, row in own) == list(range(len(lengths)))
    return found


def test_parts_with_gaps_exchange_pieces(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "PART_PIECES", 12)
    rng = random.Random(2)
    lengths = [rng.randint(20, 70) for _ in range(400)]
    exchanged = len(packed_rows(spark, lengths, 100, False))
    monkeypatch.setattr(sequence_packing, "EXCHANGES", 0)
    assert exchanged < len(packed_rows(spark, lengths, 100, False))


def test_neighbouring_pieces_share_sequences(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "PART_PIECES", 50)
    monkeypatch.setattr(sequence_packing, "EXCHANGES", 0)
    rng = random.Random(6)
    found = packed_rows(spark, [rng.randint(1, 60) for _ in range(500)], 100, True)
    parts = [{row // 50 for _, row in own} for _, own in sorted(found.items())]
    assert all(len(part) == 1 for part in parts)
    assert [min(part) for part in parts] == sorted(min(part) for part in parts)


def test_forest_rejects_what_the_plain_rules_pass(spark):
    # Made-up junk: different words, so no plain rule fails, but full of signs and digits.
    good = [prose(k) for k in range(400)]
    junk = [" ".join(word + "$%7|"[: 1 + (seed + k) % 4] * (seed % 5 + 1) for k, word in enumerate(prose(seed).split())) for seed in range(400, 420)]
    labels = spark.createDataFrame([(k, int(k < 400)) for k in range(0, 420, 2)], "doc_id long, quality int")
    rows = {r["doc_id"]: r for r in rule_outliers.rule_outliers(corpus(spark, [*good, *junk]), labels).collect()}
    assert not any(r["base_failed"] for r in rows.values())
    assert not any(rows[k]["kept"] for k in range(401, 420, 2))
    assert np.mean([rows[k]["kept"] for k in range(1, 400, 2)]) > 0.9


def test_forest_and_threshold_learn_from_every_row(spark):
    # Of 30,000 rows a single one has symbols, so a forest that leaves out rows misses it.
    columns = (*rule_outliers.COUNTS, *rule_outliers.SHAPES)
    counts = [F.lit(40 if name == "n_words" else 0).cast("long").alias(name) for name in columns if name != "n_symbols"]
    for odd in (7, 12_345, 29_999):
        rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == odd, 30).otherwise(0).alias("n_symbols"), *counts)
        forest = rule_outliers.grow_forest(rows, np.array([1]))
        usual, unusual = forest.scores(np.array([[0.0], [30 / 40]]))
        assert unusual > usual
    scored = spark.range(30_000).select((F.col("id") / 30_000).alias("score"), (F.col("id") < 29_990).cast("int").alias("quality"))
    assert rule_outliers.fit_threshold(scored) == pytest.approx(29_989.5 / 30_000, abs=1e-9)


def test_text_view_teaches_the_metadata_view_a_new_source(spark):
    # Made-up junk and prose.  The last two sources have no labels, so only labels lent by the text view tell them apart.
    rows = []
    for k in range(400):
        bad = k % 2 == 1
        text = " ".join(f"{word}$$$ junkword" for word in prose(k, 90).split()) if bad else prose(k, 90)
        rows.append((k, text[:300], "en", ("old-" if k < 200 else "new-") + ("bad" if bad else "good")))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(k, 1 - k % 2, 0) for k in range(200)], "doc_id long, quality int, toxic int")

    def by_metadata(rounds):
        scores = cotraining.cotrained_scores(docs, labels, rounds).where("doc_id >= 200")
        return {r["bad"]: r["score"] for r in scores.groupBy((F.col("doc_id") % 2).alias("bad")).agg(F.avg("metadata_score").alias("score")).collect()}

    alone, taught = by_metadata(0), by_metadata(2)
    assert alone[0] == pytest.approx(alone[1])
    assert taught[0] > taught[1] + 0.2
