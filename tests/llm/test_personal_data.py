import hashlib
import random
import re

from trackpulse.llm.personal_data import find_personal_data, personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else None,
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def spans(text):
    return [(k, m.start(), m.end()) for k, form in FORMS.items() for m in re.finditer(form, text or "") if valid(k, m[0])]


def check(given, result):
    assert sorted((str(r.doc_id), [tuple(s) for s in r.base]) for r in result) == sorted((str(d), spans(t)) for d, t in given)
    for r in result:
        assert set(r.base) <= set(r.spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s.kind == k for s in r.base) for k in FORMS)


def test_forms_in_made_up_texts(make, odd):
    """Random strings of the characters that matter, and runs long enough to
    show a slow expression."""
    rng = random.Random(2)
    pool = ["4111 1111 1111 1111", "+1 (544) 555-8128", "1.2.3.4", "a@b.c", "256", "@", ".", "-", " ", "+", "x", "7", "é🙂", "(", "\n", "_"]
    given = [(i, "".join(rng.choices(pool, k=rng.randrange(30)))) for i in range(1500)]
    given += [(-1, "7" * 5000), (-2, "x" * 5000 + "@"), (-3, "1." * 5000), (-4, "7 " * 5000), (-5, "a@b." * 1000 + "c")]
    check(given, find_personal_data(make(given)).collect())
    check([(r.doc_id, r.text) for r in odd.collect()], find_personal_data(odd).collect())


def test_a_telling_word_leads_to_other_identifiers(make):
    """Made-up texts: card numbers follow a word that nothing else follows, and
    one of them has a wrong check digit."""
    cards = [c for c in map(str, range(4_000_000_000_000_000, 4_000_000_000_000_600)) if luhn(c)]
    given = [(i, f"charged to visa {card} on page {100_000 + i}") for i, card in enumerate(cards)]
    given.append((99, "charged to visa 4000000000000001 on page 123456"))
    result = {r.doc_id: r for r in find_personal_data(make(given)).collect()}
    assert all(r.spans == r.base for i, r in result.items() if i != 99)
    assert result[99].base == [] and [tuple(s) for s in result[99].spans] == [("card", 16, 32)]


def test_a_telling_word_leads_to_forms_that_no_expression_describes(make):
    """Made-up texts: the words before phone numbers tell what follows, and a
    word before identifiers of several kinds doesn't."""
    given = [(i, f"Please call +1 (544) 555-{1000 + i}, or see +1 (544) 556-{1000 + i}") for i in range(60)]
    given += [(100 + i, f"see 10.0.0.{i} or see a{i}@b.example") for i in range(60)]
    hidden = ["123-45-6789", "030-1234567", "030 1234567", "(030) 123 4567", "+49 1234", "x12@local"]
    given += [(200 + i, f"{word}{found}{end}") for i, (found, (word, end)) in enumerate(zip(
        hidden, [("call ", "."), ("Call: ", " now"), ("call (", ")!"), ("CALL ", ", please"), ("call:", ""), ('call "', '"')]))]
    given += [(300, "see 123-45-6780."), (301, "order 030-1234568"), (302, "call me 030-1234569")]
    result = {r.doc_id: r for r in find_personal_data(make(given)).collect()}
    texts = dict(given)
    for i, found in enumerate(hidden, 200):
        assert result[i].base == [] and [(s.kind, texts[i][s.start:s.end]) for s in result[i].spans] == [("phone", found)]
    assert all(r.spans == r.base for i, r in result.items() if not 200 <= i < 300)


def test_all_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    given = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in personal_data(spark, folder).collect():
        base = ",".join(f"{k}:{a}:{b}" for k, a, b in spans(given[r.doc_id]))
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert r.spans == base  # nothing in these texts leads to more


def test_no_documents(odd):
    assert find_personal_data(odd.limit(0)).collect() == []
