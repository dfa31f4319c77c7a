"""The secret scan against a plain computation over random texts.  All credentials here are made up for the test."""

import hashlib
import math
import random
import re
from collections import defaultdict

from contrail.llm.secret_scan import MOST_OWNERS, secret_report

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""")


def made_up_texts(count: int) -> list[tuple]:
    rng = random.Random(11)
    letters = "ABCDEFGHabcdefgh0123456789"
    random_value = lambda size: "".join(rng.choices(letters, k=size))
    common = [random_value(24) for _ in range(4)]
    parts = [
        lambda: random_value(rng.choice([5, 19, 20, 30])), lambda: rng.choice(common), lambda: "AKIA" + random_value(18).upper(),
        lambda: "".join(rng.choices("0123456789abcdef", k=rng.choice([23, 24, 40]))), lambda: rng.choice(["é", "日本", "word", ".", "\n"]),
        lambda: rng.choice(["Token", "api_key", "PASSWORD", "secret'"]) + rng.choice(["=", ": ", ' = "', " "]),
    ]
    text = lambda: "".join(rng.choice(parts)() + rng.choice(["", " ", " ", "-", "."]) for _ in range(rng.randrange(25)))
    return [(i, text(), f"owner {rng.randrange(30)}") for i in range(count)]


def plain_spans(text: str) -> tuple[list, list]:
    """Base spans and further candidates, each with its value; every candidate is compared with every base span."""
    base = [("assign", *m.span(), m[2].rstrip(".")) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    base += [("access", *m.span(), m[0]) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    base += [("hex", *m.span(), m[0]) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    more = []
    for m in re.finditer("[A-Za-z0-9+/_=-]+", text):
        value = m[0]
        bits = -sum(value.count(c) / len(value) * math.log2(value.count(c) / len(value)) for c in set(value))
        mixed = all(re.search(kind, value) for kind in ("[0-9]", "[a-z]", "[A-Z]"))
        if len(value) >= 20 and mixed and bits >= 3.5 and not any(s < m.end() and m.start() < e for _, s, e, _ in base):
            more.append(("owned", *m.span(), value))
    return sorted(base, key=lambda x: (x[1], ["assign", "access", "hex"].index(x[0]))), more


def test_secrets_match_plain_computation(spark):
    texts = made_up_texts(400)
    found = {i: plain_spans(text) for i, text, _ in texts}
    owners = defaultdict(set)
    for i, _, owner in texts:
        for *_, value in [*found[i][0], *found[i][1]]:
            owners[value].add(owner)
    copied = lambda span: len(owners[span[3]]) > MOST_OWNERS
    listed = lambda spans: ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans)
    report = secret_report(spark.createDataFrame(texts, "doc_id long, text string, source string").repartition(5)).collect()
    assert len(report) == len(texts)
    for r in report:
        base, more = found[r.doc_id]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == kind for s in base) for kind in ("assign", "access", "hex")]
        assert r.base_sha256 == hashlib.sha256(listed(base).encode()).hexdigest()
        assert r.spans == listed(sorted([*base, *(s for s in more if not copied(s))], key=lambda s: s[1]))
        assert r.copied_spans == listed(sorted(filter(copied, [*base, *more]), key=lambda s: (s[1], s[0])))
    everything = [span for base, more in found.values() for span in [*base, *more]]
    assert {s[0] for s in everything} == {"assign", "access", "hex", "owned"}
    assert {copied(s) for s in everything if s[0] == "owned"} == {True, False}
