"""Personal data equals a plain regex scan, and terms that give an entity away are blanked near it.

All addresses, numbers and names are made up for the test.
"""

import random
import re

from pyspark.sql import functions as F

from logloom.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                  "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if ok:
                found.append((m.start(), rank, kind, m.end(), m[0]))
    return sorted(found)


def random_texts():
    rng = random.Random(2)
    parts = ["a", "b.c", "@", "@", ".", ".com", "-", "+1", "+", " ", "(", ")", "12", "255", "256", "0", "1.2.3.4", "é🎉", "_",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "555-0100", "\n", "00000000000255.1.1.1", "+1 (555) 010-0199"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(3000)]


def test_spans_equal_a_plain_scan(spark):
    texts = [None, "", "x" * 200_000, "1" * 50_000, "a@b.c" * 400, "a." * 50_000 + "@b.c", "1.1." * 3000, "+1" + " " * 9000, *random_texts()]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, kind string")
    found = {r.doc_id: [tuple(s) for s in r["__found"]] for r in pii.find_entities(docs.repartition(4)).collect()}
    assert all(found[i] == plain_spans(text) for i, text in enumerate(texts))
    assert sum(map(len, found.values())) > 1000


def test_disclosing_terms_are_blanked_only_beside_the_entity(spark):
    rng = random.Random(3)
    common = ["".join(rng.choices("aeinrst", k=5)) for _ in range(40)]

    def words(n):
        return " ".join(rng.choices(common, k=n))

    rows = [(i, f"{words(20)} Zebulon {words(5)} z@mail.test {words(20)}") for i in range(12)]
    rows += [(i, f"{words(20)} Quirin {words(5)} z@mail.test {words(20)}") for i in range(12, 24)]
    rows += [(i, f"{words(20)} Quirin {words(20)}") for i in range(24, 34)]
    rows += [(i, words(50)) for i in range(34, 400)] + [(400, "one place 10.0.0.1 with Rareword"), (401, None), (None, "")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, clean_text int")
    found = {r.doc_id: r for r in pii.sanitise(docs).collect()}
    for i, text in rows:
        clean = found[i].clean_text
        if i is not None and i < 12:
            assert clean == text.replace("Zebulon", "").replace("z@mail.test", "[EMAIL]")
        elif i is not None and i < 24:
            assert clean == text.replace("Quirin", "[NAME]").replace("z@mail.test", "[EMAIL]")
        elif i == 400:
            assert clean == "one place [IP] with Rareword"
        else:
            assert clean == text and found[i].pii_spans == []


def test_copies_of_one_text_are_no_evidence(spark):
    docs = spark.createDataFrame([(i, "Zebulon writes from z@mail.test" if i < 50 else f"text {i}") for i in range(200)],
                                 "doc_id bigint, text string")
    assert {r.clean_text for r in pii.sanitise(docs).where("doc_id < 50").collect()} == {"Zebulon writes from [EMAIL]"}


def test_overlapping_spans_and_empty_tables(spark):
    text = "+4111111111111.11.1.1 x"
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    r = pii.sanitise(docs).first()
    assert [tuple(s) for s in r.pii_spans] == plain_spans(text)
    assert pii.sanitise(docs.limit(0)).count() == 0


def prose(rng, n):
    return " ".join("".join(rng.choices("aeinrst", k=6)) for _ in range(n))


def cleaned(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.clean_text for r in pii.sanitise(docs).collect()}
    return [found[i] for i in range(len(texts))]


def test_two_texts_or_related_entities_are_evidence(spark):
    rng = random.Random(4)
    texts = [f"{prose(rng, 20)} Zebulon z@mail.test {prose(rng, 20)}" for _ in range(2)]
    texts += [f"{prose(rng, 20)} Acmeco {name}@acme.test {prose(rng, 20)} Once{name}" for name in "abcd"]
    texts += [prose(rng, 40) for _ in range(2000)]
    clean = cleaned(spark, texts)
    for before, after in zip(texts[:2], clean):
        assert after == before.replace("Zebulon", "[NAME]").replace("z@mail.test", "[EMAIL]")
    for before, after in zip(texts[2:6], clean[2:6]):
        assert after == re.sub(r"\w@acme.test", "[EMAIL]", before).replace("Acmeco", "[NAME]")
    assert clean[6:] == texts[6:]


def test_near_copies_are_no_evidence(spark):
    rng = random.Random(5)
    letter = f"{prose(rng, 60)} Zebulon z@mail.test {prose(rng, 60)}".split()
    texts = []
    for _ in range(8):
        copy = list(letter)
        copy[rng.randrange(55)] = copy[70 + rng.randrange(50)] = "changed"
        texts.append(" ".join(copy))
    clean = cleaned(spark, texts + [prose(rng, 40) for _ in range(500)])
    assert clean[:8] == [text.replace("z@mail.test", "[EMAIL]") for text in texts]


def test_a_name_far_from_the_entity_is_found(spark):
    rng = random.Random(6)
    footer = "sent from the office of the harbour master on the northern quay between the two old cranes"
    texts = [f"Dear Zebulon {prose(rng, 60)} {footer} z@mail.test" for _ in range(20)]
    texts += [f"Dear all {prose(rng, 60)} {footer}" for _ in range(400)]
    clean = cleaned(spark, texts)
    assert clean[:20] == [text.replace("Zebulon", "").replace("z@mail.test", "[EMAIL]") for text in texts[:20]]
    assert clean[20:] == texts[20:]


def test_words_with_vowel_signs_stay_whole(spark):
    text = "किरण किताब"
    words = spark.createDataFrame([(text,)], "text string").select(pii._words(F.col("text")).alias("words")).first().words
    assert sorted(words) == sorted(text.split())


def test_pages_with_thousands_of_shared_addresses(spark):
    rng = random.Random(7)
    words = [f"Name{i}" for i in range(2000)] * 3 + [f"u{i}@mail.test" for i in range(4000)]
    pages = [" ".join(rng.sample(words, len(words))) for _ in range(2)]
    clean = cleaned(spark, pages + [prose(rng, 40) for _ in range(1000)])
    for before, after in zip(pages, clean):
        assert after == " ".join("[EMAIL]" if "@" in word else "[NAME]" for word in before.split())


def test_long_texts_and_overlapping_spans_are_rebuilt(spark):
    rng = random.Random(8)
    texts = []
    for size in (1, 999, 1000, 1001, 5000):
        text = "".join(rng.choices("aé🎉 ", k=size))
        starts = sorted(rng.randrange(size) for _ in range(min(size, 30)))
        texts.append((text, [(start, min(size, start + rng.randrange(1, 80))) for start in starts]))
    rows = spark.createDataFrame(texts, "text string, spans array<struct<start:bigint,end:bigint>>")
    found = rows.select("text", pii._replaced(F.col("text"), F.col("spans"), lambda s: F.lit("#")).alias("out")).collect()
    wanted = {}
    for text, spans in texts:
        out, at = "", 0
        for start, end in spans:
            if start >= at:
                out += text[at:start] + "#"
            at = max(at, end)
        wanted[text] = out + text[at:]
    assert {r.text: r.out for r in found} == wanted
