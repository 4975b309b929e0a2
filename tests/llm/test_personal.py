import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shopflow.llm import personal as p

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    odd = [int(d) for d in number[::-2]]
    even = [sum(divmod(2 * int(d), 10)) for d in number[-2::-1][::2]]
    return (sum(odd) + sum(even)) % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            number = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".") if kind == "ip"),
                    "card": 16 <= len(number) <= 19 and luhn(number),
                    "phone": 8 <= len(number) <= 15}[kind]:
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(found)


# Made-up personal data: test card numbers, reserved addresses and invented phone numbers.
TEXTS = [
    None, "", "nothing here", "a@b.c", "é😀 first.last+x@mail.example.com_y@z.example, a@b",
    "a@@b.c d@e..f @g.h", "192.0.2.1 1.2.3.4.5.6.7.8 256.1.1.1 00000000255.0.0.1 1.2.3",
    "4111 1111 1111 1111, 4111-1111-1111-1112 4111  1111 1111 1111 1",
    "+1 (017) 555-7713 +12 +1 2 +49.30.5550000-123456789012345 +1 (2) 5 55-01 00 )",
    "+4111111111111111 x@4111111111111111.example 10.0.0.1@x.example", "1" * 3000,
    "a@b" + ".c" * 50_000, "1-" * 3000 + " x@y.example", "+" + "1 " * 3000,
]


def spans_of(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = frame.select("id", p.base_spans(p.F.coalesce("text", p.F.lit(""))).alias("s")).collect()
    return [",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.s) for r in sorted(rows)]


def test_patterns_match_the_plain_ones(spark):
    assert spans_of(spark, TEXTS) == [plain_spans(t) for t in TEXTS]


def test_long_runs_of_one_character(spark):
    long = ["a" * 1_000_000 + "@", "1" * 1_000_000, "1-" * 500_000, "+" + "1 " * 500_000]
    assert spans_of(spark, long) == [""] * 4
    many = spans_of(spark, ["x@y.example " * 5000])[0].split(",")
    assert many[-1] == f"email:{12 * 4999}:{12 * 4999 + 11}" and len(many) == 5000


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text("a1.@+ -(é4", max_size=40), min_size=200, max_size=300))
def test_patterns_on_random_texts(spark, texts):
    assert spans_of(spark, texts) == [plain_spans(t) for t in texts]


def people():
    """Made-up notes: "zorblatt" and "7791" only ever stand near one address."""
    filler = ["one plain line", "quite another thing", "words without end", "some more of it",
              "nothing to see", "all the same"]
    near = [(i, f"{filler[i]} {'Zorblatt' if i < 5 else 'the'} zx@mail.example 7791 {filler[-i]}")
            for i in range(6)]
    far = [(100 + i, f"the {filler[i % 6]} " * 30) for i in range(60)]
    copies = [(200 + i, "qwertzu qq@mail.example stands here often") for i in range(10)]
    return near + far + copies + [(300, "zorblatt alone"), (None, None), (0, near[0][1])]


def test_words_that_reveal_an_address(spark, tmp_path):
    docs = spark.createDataFrame([(*r, 1, "x") for r in people()],
                                 "doc_id long, text string, spans int, text_key string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = p.personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == len(people())
    got = {r.doc_id: r for r in rows}
    text = dict(people())[1]
    base, word, number = (f"{kind}:{text.index(w)}:{text.index(w) + len(w)}" for kind, w in (
        ("email", "zx@mail.example"), ("term", "Zorblatt"), ("term", "7791")))
    assert got[1].spans == f"{base},{word},{number}"
    assert got[1].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert (got[1].n_email, got[1].n_phone) == (1, 0)
    assert "term" not in got[205].spans  # copies are no evidence
    assert got[300].spans == "" and got[None].spans == ""


def test_masked_texts(spark):
    docs = spark.createDataFrame(people(), "doc_id long, text string")
    got = {r.doc_id: r.text for r in p.mask_personal_data(spark, docs).collect()}
    assert got[1] == "quite another thing  [email]  all the same"
    assert got[300] == "zorblatt alone" and got[None] is None
    assert got[200] == "qwertzu [email] stands here often"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert p.find_personal_data(spark, docs).count() == 0
