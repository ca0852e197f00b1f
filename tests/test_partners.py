"""Partner names with one wrong letter, against a plain search. All call types are made up for the test."""

from __future__ import annotations

import random

from gapwatch.operators.partners import near_call_types


def one_off(piece: str, token: str) -> bool:
    short, long = sorted((piece, token), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_near_call_types_match_a_plain_search(spark):
    rng = random.Random(4)
    tokens = {1: "Valmere", 2: "val%e", 3: "fjørde", 4: "a_b", 5: "x", 6: "ab"}
    texts = {"", " ", "VALMERE", "valmmere", "valmre", "ALMERE", "VALMER", "val%%e", "FJØRD", "fj#rde", "valXere claim", "zz", "x", "b"}
    for _ in range(300):
        token = list(tokens[rng.choice([1, 2, 3, 4])])
        for _ in range(rng.choice([1, 1, 2])):
            at = rng.randrange(len(token))
            token[at:at + rng.choice([0, 1])] = rng.choice(["", "Q", "a", "%"])
        texts.add(rng.choice(["", "pre ", "Ä"]) + "".join(token) + rng.choice(["", " post"]))
    want = set()
    for text in texts:
        up = text.upper()
        for partner, token in tokens.items():
            t = token.upper()
            pieces = (up[i:i + n] for n in range(len(t) - 1, len(t) + 2) for i in range(len(up) - n + 1))
            if t not in up and any(abs(len(p) - len(t)) <= 1 and one_off(p, t) for p in pieces):
                want.add((text, partner))
    orders = spark.createDataFrame([(t,) for t in [*texts, *texts, None]], "call_type string")
    partners = spark.createDataFrame(list(tokens.items()), "partner_id int, token string")
    found = [tuple(r) for r in near_call_types(orders, partners).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    assert len(want) > 200
