import random
import re
from collections import Counter, defaultdict

import pytest

from trackpulse.llm.phrases import collocations


def expected(rows, often, first=2000, longest=5):
    """Every phrase of every piece, counted one by one."""
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for i in range(len(words)):
                for k in range(1, min(longest, len(words) - i) + 1):
                    counts[lang or "und"][tuple(words[i:i + k])] += 1
    out = []
    for lang, of in counts.items():
        found = {p: a for p, a in of.items() if len(p) > 1 and a >= often}
        inside = {q for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if (q := p[i:j]) != p and a >= of[q]}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * total[lang] // (of[p[:k]] * of[p[k:]]), k, of[p[:k]], of[p[k:]])
                                     for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(scored)[:first])]
    return sorted(out)


def texts():
    rng = random.Random(7)
    vocabulary = ["the", "The", "new", "york", "city", "été", "a", "a", "of", "x²", "don't"]
    rows = []
    for i in range(300):
        words = [rng.choice(vocabulary) + rng.choice(["", "", "", ",", "\n", "."]) for _ in range(rng.randrange(60))]
        rows.append((i, " ".join(words) + "\tnew york city hall", rng.choice(["en", "en", "fr", None, "und"])))
    return rows + [(400, None, "en"), (401, "", "de"), (402, "a " * 3000, "en"), (403, " .,\r", "en")]


@pytest.mark.parametrize("limits", [{}, {"bits": 1 << 15, "most_leaves": 20}])
def test_equals_counting_every_phrase(spark, make, limits):
    rows = texts()
    for often in (3, 40):
        assert sorted(map(tuple, collocations(make(rows), often, **limits).collect())) == expected(rows, often)


def test_only_the_best_are_returned(make):
    rows = texts()
    assert sorted(map(tuple, collocations(make(rows), 5, first=3).collect())) == expected(rows, 5, first=3)


def test_no_documents(make):
    assert collocations(make([])).count() == 0
