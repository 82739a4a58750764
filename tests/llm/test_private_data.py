import random
import re

from plantlens.llm import private_data

# All addresses and numbers below are made up for the tests.
FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_search(text):
    def holds(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {"email": True, "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and private_data.passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    return [(kind, *m.span()) for kind, form in FORMS.items() for m in re.finditer(form, text) if holds(kind, m[0])]


def test_addresses_equal_a_plain_search():
    rng = random.Random(0)
    for _ in range(30_000):
        text = "".join(rng.choices("a@.-+1 23(b\n%é", k=rng.randint(0, 40)))
        assert private_data.find_addresses(text) == plain_search(text)


def test_check_sum():
    assert private_data.passes_luhn("4111111111111111") and not private_data.passes_luhn("4111111111111112")


def test_long_runs_take_no_time():
    for text in ("1" * 300_000, "a" * 300_000, "1." * 200_000, "+1 " + " " * 300_000):
        private_data.find_addresses(text)


def test_words_that_always_stand_beside_an_address_are_hidden(spark):
    texts = [f"é number {i} reach Kestrel at ann@example.org or by post {i * 7}" for i in range(5)] + ["kestrel came back"]
    texts += [f"number {i} by post at noon" for i in range(60)] + [None, "", "bob@example.org wrote once from Elsewhere"] * 2
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "bob@example.org", 1, "x")],
                                 "doc_id int, text string, start int, spans string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in private_data.find_private_data(spark, docs, disclosure=0.8).collect()}
    hidden = {(i, texts[i][s[1]:s[2]].lower()) for i, spans in found.items() if i is not None for s in spans if s[0] == "term"}
    assert {word for _, word in hidden} == {"é", "kestrel", "reach", "or"} and (5, "kestrel") in hidden
    assert found[None] == [("email", 0, 15)] and found[66] == found[67] == []
    clean = private_data.hide(docs, private_data.find_private_data(spark, docs, disclosure=0.8)).where("doc_id in (0, 5, 66)").orderBy("doc_id").collect()
    assert [r.text for r in clean] == ["[TERM] number 0 [TERM] [TERM] at [EMAIL] [TERM] by post 0", "[TERM] came back", None]
    assert clean[0].spans == "x"
    assert private_data.find_private_data(spark, docs.limit(0)).count() == 0


def test_words_far_from_addresses_that_each_occur_once_are_hidden(spark):
    filler = "then came a long and quite ordinary tale of a river"
    texts = [f"Kestrel {i} {filler} {i} write to name{i}@example.org for more {i}" for i in range(12)]
    texts += [f"{filler} number {i} for more write to us" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = {(r.doc_id, texts[r.doc_id][s.start:s.end]) for r in private_data.find_private_data(spark, docs).collect() for s in r.spans if s.kind == "term"}
    assert terms == {(i, "Kestrel") for i in range(12)}
