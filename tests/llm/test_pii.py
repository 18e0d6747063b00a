import re

from editsurge.llm import pii

#: The definitions as plain patterns, and the tests of their matches.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, match):
    digits = re.sub(r"[^0-9]", "", match)
    return {"email": True, "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else 0,
            "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def plain_spans(text):
    return sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "")
                  if valid(kind, m[0]))


# All addresses and numbers are made up for this test.
TEXTS = [None, "", "no data", "a@b.c_x@d.e.f, .@x.y a@b a@b. x@y-z.com.", "é🙂 ip 1.2.3.4.5 256.1.1.1 001.02.3.255 9.9.9",
         "4111 1111 1111 1111 4111-1111-1111-1112 411111111111111 5500005555555559 1 2", "+1 (459) 555-9246 +12 +1 2 3 4 5 6 7 8 9 +1+2",
         "x" * 50000, "1" * 50000, "a." * 20000 + "@", "1 " * 20000, "mail a@b.cd " * 400, "+1 (459) 555-9246 +1 (459) 555-9246"]


def test_fixed_formats_equal_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, TEXTS[3], "x")], "doc_id long, text string, base string")
    got = pii.find_personal_data(docs).withColumn("list", pii.span_list("base")).collect()
    assert len(got) == len(docs.collect())
    for r in got:
        assert [tuple(s) for s in r.base] == plain_spans(r.row.text)
        assert r.list == ",".join(f"{list(PLAIN)[k]}:{a}:{b}" for a, k, b in plain_spans(r.row.text))
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_patterns_find_identifiers_of_unseen_format(spark):
    known = [(i, f"Please write to user{i}@mail.example today, it is item {i}0000.") for i in range(12)]
    docs = spark.createDataFrame([*known, (100, "Please write to @handle_77 today"), (101, "it is item 77777 again")], "doc_id long, text string")
    rows = {r.row.doc_id: r for r in pii.find_personal_data(docs).collect()}
    assert [tuple(s) for s in rows[100].spans] == [(16, 4, 26)] and not rows[100].base
    assert not rows[101].spans
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert masked[3] == "Please write to [EMAIL] today, it is item 30000." and masked[100] == "Please write to [IDENTIFIER] today"
    assert masked[101] == "it is item 77777 again" and pii.mask_personal_data(docs).columns == docs.columns
