"""Document operators against brute force on small made-up rows."""

import itertools
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridewise.llm import (license_notices, line_quality, near_duplicates, pseudonyms,
                          repeated_passages, source_mix)
from ridewise.llm.components import connected_components

WORDS = [a + b for a in ("ba", "de", "ki", "lo", "mu", "ra") for b in ("n", "st", "ver", "zo", "p")]
ODD = [None, "", "  \n\t", "one", "One", "x " * 30000, "é ü\n日本 語"]


def prose(seed, n=80):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(50)) for _ in range(n))


def edited(text, places):
    words = text.split()
    for at in places:
        words[at] = f"edit{at}"
    return " ".join(words)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_all_pairs(spark, documents):
    rnd = random.Random(2)
    base = prose(1)
    texts = ODD + [base] * 3 + [edited(base, rnd.sample(range(80), rnd.randrange(5))) for _ in range(60)]
    texts += [prose(9), edited(prose(9), [3]), "a b c d e f g h", "a b c d e f g"]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].kept for i in range(len(texts))] == [g == i for i, g in enumerate(group)]
    left = near_duplicates.one_of_each(documents(texts + texts, [*range(len(texts))] * 2))
    assert sorted(r.doc_id for r in left.collect()) == [i for i, g in enumerate(group) if g == i]


def test_parity_never_overstates_the_difference():
    hashes = near_duplicates.shingle_hashes
    for i in range(40):
        text = prose(i, 10 + 40 * i)
        a, b = (hashes(t, near_duplicates._WordHashes()) for t in (text, edited(text, range(0, i // 2, 2))))
        bits = near_duplicates.parity(a) ^ near_duplicates.parity(b)
        differ = sum(int(x).bit_count() for x in bits)
        assert differ <= len(set(a.tolist()) ^ set(b.tolist()))
        assert (differ > 0) == (i > 1)


def test_components_of_a_chain(spark):
    pairs = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(pairs).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50}


def test_line_quality(spark, documents):
    menu = "Home About Contact Help"
    texts = [f"{menu}\n{prose(i, 40)}" for i in range(20)] + ODD + [f"{menu}\n{menu}\n{menu}"]
    texts += [" ".join(["a b c d e"] * 4 + [prose(5, 90)]), prose(6, 9), "# $\n# $\n" + prose(7, 20)]
    got = {r.doc_id: r for r in line_quality.line_quality(documents(texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        again = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        assert tuple(got[i])[1:7] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(again), failed), i
    assert all(got[i].kept and got[i].n_common_words == 4 for i in range(20))
    assert not got[20 + len(ODD)].kept
    assert line_quality.good_documents(documents(texts)).columns == documents(texts).columns


def test_common_lines_leave_the_text(spark, documents):
    menu, article = "Home About Contact Help", "\n".join(prose(100 + i, 12) for i in range(10))
    pages = [f"{menu}\n{prose(i, 40)}\n\n{prose(50 + i, 9)}" for i in range(12)]
    near_copies = [f"{article}\ncopy {i}" for i in range(30)]
    others = [prose(200 + i, 40) for i in range(60)]
    df = documents(pages + near_copies + others, sources=["site"] * 12 + ["mirror"] * 30 + ["blog"] * 60)
    good = {r.doc_id: r for r in line_quality.good_documents(df).collect()}
    quality = {r.doc_id: r for r in line_quality.line_quality(df).collect()}
    for i, page in enumerate(pages):
        assert good[i].text == quality[i].text == page.removeprefix(menu + "\n")
        assert good[i].n_chars == len(good[i].text)
    assert all(quality[12 + i].text == text for i, text in enumerate(near_copies + others))


def test_mix_meets_targets_and_keeps_limits(spark, documents):
    texts = [prose(i, 30 + i % 90) for i in range(300)] + ODD
    sources = [("a", "b", "b", "b", "c", None)[i % 6] for i in range(len(texts))]
    df = documents(texts, sources=sources)
    rows = source_mix.mixed_sizes(df).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(rows) == len(texts)
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    weights = dict(zip(["a", "b", "c", None], (5, 2, 1, 5)))
    free = {s: target[s] / weights[s] for s in target if target[s] < 3 * sizes[s] - 1e-6}
    assert max(free.values()) == pytest.approx(min(free.values()))
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] + 64 for s in target)
    mixed = source_mix.mixed_documents(df)
    assert mixed.columns == df.columns
    words = Counter()
    for r in mixed.collect():
        words[r.source] += len(r.text.split())
    assert words == taken
    assert sorted(source_mix.mixed_sizes(df).collect(), key=str) == sorted(rows, key=str)


def test_shards_hold_whole_blocks(spark):
    sizes = {"a": [100, 3, 1, 250], None: [64, 64]}
    rows = [(s, sum(n[:i]), n[i]) for s, n in sizes.items() for i in range(len(n))]
    packed = spark.createDataFrame(rows, "source string, start long, size long")
    targets = spark.createDataFrame([("a", 354, 300.0), (None, 128, 182.0)],
                                    "source string, source_size long, target double")
    blocks = source_mix.mixed_blocks(packed, targets, block_words=10).collect()
    assert sorted((b.shard, b.position) for b in blocks) == [(0, i) for i in range(len(blocks))]
    owner = {s: [start for of, start, size in rows if of == s for _ in range(size)] for s in sizes}
    for b in blocks:
        places = range(b.block * 10, min(b.block * 10 + 10, len(owner[b.source])))
        held = [(p.start, p.start + p.skip + k) for p in b.pieces for k in range(p.n)]
        assert held == [(owner[b.source][i], i) for i in places]


def test_internal_names_do_not_clash(documents):
    # Made-up rows whose columns have names that the operators use themselves.
    df = documents(["call 212-555-0143 or write", "call 212-555-0143 or write", None])
    names = ["forms", "private", "Text_Hash", "chosen_id", "chosen_text"]
    df = df.select("*", *[F.lit(name).alias(name) for name in names])
    for result in (near_duplicates.one_of_each(df), pseudonyms.pseudonymised(df, "k").drop("n_private")):
        assert result.columns == df.columns
        assert all([r[name] for name in names] == names for r in result.collect())


def test_permutation_visits_every_index_once(spark):
    from pyspark.sql import functions as F
    for n in (1, 2, 7, 100):
        out = spark.range(n).select(source_mix.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(1))).collect()
        assert sorted(r[0] for r in out) == list(range(n))


def test_pseudonyms_keep_format_and_links(spark, documents):
    # Made-up personal data: a valid and an invalid card number, phone, address and dates.
    texts = ["pay 4111-1111-1111-1111 now", "pay 4111111111111112", "call +1 (743) 555-3824.",
             "from 10.0.0.255 on 1984-02-29, 13/13/1999", "a.b@mail.example.org and 4111-1111-1111-1111",
             "token = \"24be64439e3e49cf\"", None, "", "plain text 12"]
    got = {r.doc_id: r for r in pseudonyms.pseudonymised(documents(texts), "k").collect()}
    card = re.fullmatch(r"pay (\d{4}-\d{4}-\d{4}-\d{4}) now", got[0].text)[1]
    digits = [int(c) for c in card if c != "-"][::-1]
    assert sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) in range(0, 200, 10)
    assert card != "4111-1111-1111-1111" and card in got[4].text and "a.b@" not in got[4].text
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4}\.", got[2].text) and got[2].text != texts[2]
    assert re.fullmatch(r"from \d+\.\d+\.\d+\.\d+ on \d{4}-\d\d-\d\d, 13/13/1999", got[3].text)
    assert "24be" not in got[5].text
    assert [got[i].text for i in (1, 6, 7, 8)] == [texts[i] for i in (1, 6, 7, 8)]
    assert [got[i].n_private for i in range(9)] == [1, 0, 1, 2, 2, 1, 0, 0, 0]


def test_card_numbers_beside_other_numbers(spark, documents):
    # Made-up card data: well-known test numbers with expiry dates, codes and other numbers.
    card, other = "4111 1111 1111 1111", "5500-0000-0000-0004"
    texts = [f"{card} 12/27", f"{card} 123", f"12 {card}", f"123456 {card} 12/27", f"{card} {other} 99",
             f"{card} 12/05/2024", "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16", card]
    got = {r.doc_id: r for r in pseudonyms.pseudonymised(documents(texts), "k").collect()}
    new = got[7].text
    assert new != card and re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", new)
    assert [got[i].text for i in range(4)] == [t.replace(card, new) for t in texts[:4]]
    assert got[4].text.startswith(new) and other not in got[4].text and got[4].text.endswith(" 99")
    assert got[5].text.startswith(new) and "12/05/2024" not in got[5].text
    assert got[6].text == texts[6]
    assert [got[i].n_private for i in range(8)] == [1, 1, 1, 1, 2, 2, 0, 1]


def test_repeated_passage_stays_once(spark, documents):
    passage = ". ".join(prose(s, 12).capitalize() for s in range(5)) + "."
    texts = [f"{prose(20, 30)}. {passage} {prose(21, 30)}.", f"{prose(22, 30)}. {passage} {prose(23, 30)}.",
             prose(24, 60), *ODD]
    df = documents(texts)
    got = {r.doc_id: r for r in repeated_passages.without_repeated_passages(df).collect()}
    assert got[1].text == f"{prose(22, 30)}. {prose(23, 30)}."
    assert all(got[i].text == texts[i] for i in range(len(texts)) if i != 1)
    assert all("".join(repeated_passages.pieces(t)) == t for t in texts if t)


def test_repeats_inside_unended_sentences(spark, documents):
    passages = [prose(300 + i, 50) for i in range(20)]
    texts = [f"{prose(400 + i, 30)} {p} {prose(500 + i, 30)}" for i, p in enumerate(passages)]
    texts += [f"{prose(600 + i, 17)} {p} {prose(700 + i, 40)}" for i, p in enumerate(passages)]
    rows = repeated_passages.without_repeated_passages(documents(texts)).collect()
    got = {r.doc_id: r.text for r in rows}
    for i in range(20):
        assert got[i] == texts[i]
        own = f"{prose(600 + i, 17)} ", f" {prose(700 + i, 40)}"
        assert got[20 + i].startswith(own[0]) and got[20 + i].endswith(own[1])
        assert len(got[20 + i].split()) <= 17 + 40 + 25


def test_license_notices(spark, documents):
    notice = license_notices.TEMPLATES["bsd"]
    texts = ["Under the MIT\nLicense; mit-license!", prose(1) + "\n" + notice.replace(" and ", "\n", 1),
             "mit licenses", *ODD]
    got = [tuple(r)[1:] for r in sorted(license_notices.license_notices(documents(texts)).collect())]
    assert got[0] == (6, 2, 2, 4, "mit", "mit", 1.0)
    assert got[1][1:6] == (0, None, None, "", "bsd") and 0.8 <= got[1][6] <= 1
    assert got[2][1:] == (0, None, None, "", "", 0.0)
    assert got[3] == (0, 0, None, None, "", "", 0.0)


def test_versions_and_variants_of_licenses():
    index = license_notices.TemplateIndex(license_notices.TEMPLATES, {})
    fsf = ("you can redistribute it and/or modify it under the terms of the GNU {}General Public License as "
           "published by the Free Software Foundation; either version {} of the License, or any later version")
    cases = {text: {label} for label, text in license_notices.TEMPLATES.items()}
    cases |= {fsf.format("", 2): {"gpl-2.0"}, fsf.format("", 3): {"gpl-3.0"},
              fsf.format("Lesser ", "2.1"): {"lgpl-2.1"}, fsf.format("Lesser ", 3): {"lgpl-3.0"},
              fsf.format("Affero ", 3): {"agpl-3.0"}, "licensed under the GNU General Public License": set()}
    for text, labels in cases.items():
        for around in ("", prose(8, 45)):
            words = license_notices.words_of(f"{around} {text} {around}")
            assert {label for label, _ in index.matches(words)} == labels, text


@pytest.mark.parametrize("job", [
    near_duplicates.near_duplicates, near_duplicates.one_of_each, line_quality.line_quality,
    line_quality.good_documents, source_mix.mixed_sizes, source_mix.mixed_documents,
    repeated_passages.without_repeated_passages, license_notices.license_notices,
    lambda d: pseudonyms.pseudonymised(d, "k")])
def test_empty_table(documents, job):
    assert job(documents([])).collect() == []


def test_passages_equal_brute_force(spark, documents):
    """A document loses exactly the words of spans that another one or itself has before."""
    rnd = random.Random(8)
    shared = [prose(800 + i, 70) for i in range(4)]
    texts = [" ".join([prose(900 + i, rnd.randrange(40)), *rnd.choices(shared, k=rnd.randrange(3)),
                       prose(950 + i, rnd.randrange(40))]) for i in range(40)]
    found = {r.doc_id: r for r in repeated_passages.without_repeated_passages(documents(texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        parts, gone, own = repeated_passages.pieces(text), set(), set()
        sizes = [len(p.split()) for p in parts]
        runs = {(a, b) for a in range(len(parts)) for b in range(a + 1, len(parts) + 1) if sum(sizes[a:b]) >= 25
                and (sum(sizes[a:b - 1]) < 25 or sum(sizes[a + 1:b]) < 25)}
        for a, b in sorted(runs):
            run = " ".join("".join(parts[a:b]).lower().split())
            if run in seen or run in own:
                gone.update(range(a, b))
            own.add(run)
        seen |= own
        assert found[i].text == "".join(p for k, p in enumerate(parts) if k not in gone)
        assert found[i].n_removed_chars == len(text) - len(found[i].text)


def test_passages_with_clashing_names_and_shared_ids(spark):
    passage = prose(30, 60)
    rows = [(1, passage, "a", 1), (1, passage, "b", 2), (None, passage, "c", 3), (2, None, "d", 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, hash string, left int")
    got = {r.hash: r for r in repeated_passages.without_repeated_passages(df).collect()}
    assert [got[k].text for k in "abcd"] == [passage, passage, "", None]
    assert [got[k].left for k in "abcd"] == [1, 2, 3, 4]


def test_common_lines_are_those_of_their_source(spark):
    furniture = "Read more about made-up things"
    pages = [(i, "a", f"{prose(i, 30)}\n{furniture if i % 3 else prose(i + 500, 6)}") for i in range(60)]
    prose_line = [(100 + i, "b", f"{prose(200 + i, 30)}\n{furniture if i < 12 else prose(i + 700, 6)}")
                  for i in range(900)]

    def texts(rows):
        df = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("_left", F.lit(1))
        return {r.doc_id: r.text for r in line_quality.good_documents(df).collect()}

    alone, among = texts(pages), texts(pages + prose_line)
    assert alone == {i: text for i, text in among.items() if i < 100}
    assert all(furniture not in text for text in alone.values())
    # Twelve of 900 texts are no furniture of their source.
    assert all(among[i] == text for i, _, text in prose_line)


def test_many_phrases_are_counted_in_one_pass():
    words = b"mit license ".split() * 80_000
    began = time.perf_counter()
    places = [at for at, _ in license_notices._phrase_places(words)]
    assert places == list(range(0, 160_000, 2))
    assert time.perf_counter() - began < 5


def test_pseudonyms_of_valid_numbers_are_valid(spark, documents):
    rnd = random.Random(12)
    # Made-up numbers, valid by form alone.
    phones = [f"{rnd.randrange(200, 1000)}-{rnd.randrange(200, 1000)}-{rnd.randrange(10000):04}" for _ in range(2000)]
    areas = [n for n in range(1, 900) if n != 666]
    social = [f"{rnd.choice(areas):03}-{rnd.randrange(1, 100):02}-{rnd.randrange(1, 10000):04}" for _ in range(2000)]
    odd = ["000-00-0000", "666-12-0000", "950-00-1234", "123-045-6789"]
    rows = pseudonyms.pseudonymised(documents([*phones, *social, *odd]), "k").collect()
    new = [r.text for r in sorted(rows, key=lambda r: r.doc_id)]
    assert all(re.fullmatch(r"[2-9]\d\d-[2-9]\d\d-\d{4}", n) for n in new[:2000])
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", n) for n in new[2000:4000])
    for old, changed in ((phones, new[:2000]), (social, new[2000:4000])):
        assert len(set(changed)) == len(set(old)) and sum(a == b for a, b in zip(old, changed)) < 5
    assert [len(n) for n in new[4000:]] == [len(n) for n in odd]


def test_pseudonym_key_is_hidden(spark, documents):
    key = pseudonyms.key_of(spark)
    assert key == pseudonyms.key_of(spark) != "change-me"
    plan = pseudonyms.pseudonymised(documents(["a@example.org"]), key)._jdf.queryExecution().toString()
    assert "sha2" in plan and key not in plan
