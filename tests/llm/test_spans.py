"""Personal data and secrets: known spans against a direct use of their patterns,
very long texts, and names that only look random.  All data is made up."""

import hashlib
import random
import re
import string


from rateloom.llm import pii, secrets

PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET = {
    "assign": r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+",
}


def luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match[0])
    return {
        "email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in match[0].split(".")),
        "card": lambda: 14 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 10 <= len(digits) <= 15,
        "assign": lambda: len(match[1]) >= 8, "access": lambda: len(match[0]) >= 16, "hex": lambda: len(match[0]) >= 32,
    }[kind]()


def direct(text, patterns):
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, p) in enumerate(patterns.items())
             for m in re.finditer(p, text) if holds(kind, m)]
    return ",".join(label for _, _, label in sorted(found))


def random_texts(pieces, n=300):
    draw = random.Random(n)
    return ["".join(draw.choice(pieces) for _ in range(draw.randrange(40))) for _ in range(n)]


def test_known_personal_data_equals_its_patterns():
    pieces = ["a", "b.c", "@", ".", "-", " ", "+", "(", ")", "1", "23", "4111 1111 1111 1111", "10.0.0.", "0255", "é", "\U0001f600"]
    for text in random_texts(pieces, 3000):
        assert pii._label(pii.known_spans(text)) == direct(text, PERSONAL), text


def test_known_secrets_and_their_digest_equal_the_patterns(documents):
    pieces = ["password", "Token", "api_key", " ", "=", ":", '"', "AKIA", "AB12CD34", "deadbeef", "0123456789abcdef", "é", "\U0001f600", "\n", "x"]
    texts = random_texts(pieces)
    for r in secrets.scan(documents(*enumerate(texts))).collect():
        expected = direct(texts[r["doc_id"]], SECRET)
        assert r["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
        assert set(filter(None, expected.split(","))) <= set(r["spans"].split(","))


def test_very_long_words(documents):
    texts = ["a" * 10**6, "1" * 10**6, "1.2.3." + "0" * 10**6, "deadbeef " * 10**5, "ab1" * 300_000, "a_" * 400_000]
    assert len(secrets.scan(documents(*enumerate(texts))).collect()) == len(texts)
    assert [pii._label(pii.known_spans(t)) for t in texts] == ["", "", f"ip:0:{10**6 + 6}", "", "", ""]


def test_names_and_paths_are_no_secrets_but_random_strings_are(documents):
    draw = random.Random(0)
    words = "handler image settings user account config module parser service client request response manager index".split()
    styles = ["_".join, "-".join, "/".join, lambda w: "".join(x.title() for x in w), lambda w: "_".join(w).upper()]
    names = [f"{draw.choice(styles)([draw.choice(words) for _ in range(4)])}_{draw.randrange(100)}" for _ in range(400)]
    alphabets = [string.digits + "abcdef", string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/"]
    strings = ["".join(draw.choice(alphabets[i % 3]) for _ in range(30)) for i in range(300)]
    found = [r["spans"] != "" for r in secrets.scan(documents(*enumerate(names + strings))).orderBy("doc_id").collect()]
    assert sum(found[:400]) < 20
    assert sum(found[400:]) > 285
