"""Labelled examples of secrets and harmless strings, made from known formats.

They let the network of ``secret_scan`` learn what keys look like whatever the
documents hold.  All keys are random characters in the format of real ones.
"""

from __future__ import annotations

import re
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from uuid import UUID as UUID_TYPE

ALNUM = ascii_letters + digits
BASE64, BASE64_URL = ALNUM + "+/", ALNUM + "-_"
WORDS = (
    "the of and to in is for with this that archive page index user name report mail site data file image local lib"
    " share config test main build release version example news blog item order product chapter summary static assets"
    " python module package docs guide project update server client service north river station market history"
).split()
ENDINGS = ["html", "txt", "py", "tar.gz", "com", "org", "example", "json", "png", "js", "pdf", "csv"]
AROUND = [(" ", " "), (' "', '" '), (" (", ") "), ("\n", "\n"), (": ", ", "), (" '", "'. "), (" <", "> ")]

SEPARATORS = re.compile(r"[+/_.=-]+")
UUID = re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
# A word or joinedWords with a short number, two words around one, a number with a short unit, or part of a time stamp.
PLAIN = re.compile(r"[A-Z]?[a-z]{3,15}\d{1,4}[A-Z]?[a-z]{3,15}|(?:[A-Z]?[a-z]{1,15}|[A-Z]{1,8}|[A-Z]?[a-z]{2,15}(?:[A-Z][a-z]{2,15}){1,5})\d{0,4}|\d{1,8}[A-Za-z]{0,2}|(?:\d{6})?\d\dT\d{2,6}Z?")


def is_plain(s: str) -> bool:
    """Whether a string has a known harmless form: host names, paths, dates, identifiers, UUIDs."""
    return all(PLAIN.fullmatch(part) for part in SEPARATORS.split(UUID.sub("", s)) if part)


def secret(pick: Random) -> str:
    """A random key in one of the common formats."""

    def some(chars: str, n: int) -> str:
        return "".join(pick.choices(chars, k=n))

    makers = [
        lambda: f"eyJ{some(BASE64_URL, 33)}.eyJ{some(BASE64_URL, pick.randint(40, 120))}.{some(BASE64_URL, 43)}",
        lambda: pick.choice(["ghp_", "gho_", "ghs_", "npm_"]) + some(ALNUM, 36),
        lambda: pick.choice(["sk_live_", "rk_live_", "glpat-", "sk-"]) + some(ALNUM, pick.choice([20, 24, 48])),
        lambda: f"xoxb-{some(digits, 11)}-{some(digits, 11)}-{some(ALNUM, 24)}",
        lambda: "AIza" + some(BASE64_URL, 35),
        lambda: some(BASE64, 43) + "=",
        lambda: some(BASE64, pick.choice([22, 86])) + "==",
        lambda: some(BASE64, 40),
        lambda: some(BASE64_URL, pick.choice([24, 32, 43])),
        lambda: some("0123456789ABCDEF", pick.choice([32, 40, 64])),
        lambda: some("0123456789abcdef", pick.choice([32, 40, 64])),
        lambda: some(ascii_lowercase + digits, pick.choice([24, 32, 40])),
        lambda: some(ascii_uppercase + digits, pick.choice([20, 26, 32])),
        lambda: some(ALNUM, pick.choice([20, 24, 32])),
    ]
    return pick.choice(makers)()


def harmless(pick: Random) -> str:
    """A host name, path, date or identifier with letters and digits, of 16 characters or more."""

    def word() -> str:
        return pick.choice(WORDS) + (str(pick.randint(0, 2030)) if pick.random() < 0.4 else "")

    def words(least: int, most: int, between: str) -> str:
        return between.join(word() for _ in range(pick.randint(least, most)))

    def joined() -> str:
        """A made-up name of a few syllables, so that no list of words is learned by heart."""
        name = "".join(pick.choice("bcdfghjklmnprstvwyz") + pick.choice("aeiou") + pick.choice(["", "n", "r", "s", "ng"]) for _ in range(pick.randint(2, 4)))
        return pick.choice([name, name.title()])

    def day() -> str:
        return f"{pick.randint(1990, 2030)}-{pick.randint(1, 12):02}-{pick.randint(1, 28):02}"

    makers = [
        lambda: f"//{words(1, 3, '.')}.{pick.choice(ENDINGS)}/{words(1, 8, '/')}.{pick.choice(ENDINGS)}",
        lambda: f"/{words(2, 9, '/')}.{pick.choice(ENDINGS)}",
        lambda: f"{words(2, 3, '.')}.{pick.choice(ENDINGS)}",
        lambda: f"{words(2, 8, pick.choice('-_'))}",
        lambda: f"{words(2, 6, '_').upper()}",
        lambda: pick.choice(["get", "set", "is", "new"]) + "".join(w.title() for w in pick.choices(WORDS, k=pick.randint(2, 5))) + str(pick.randint(1, 99)),
        lambda: f"{words(1, 3, '-')}-{pick.randint(0, 20)}.{pick.randint(0, 20)}.{pick.randint(0, 20)}.{pick.choice(ENDINGS)}",
        lambda: f"/{words(1, 3, '/')}/{day().replace('-', '/')}/{words(1, 6, '-')}",
        lambda: f"{day()}T{pick.randint(0, 23):02}-{words(1, 2, '-')}",
        lambda: f"{day().replace('-', '')}T{pick.randint(0, 235959):06}Z",
        lambda: f"{words(1, 2, '.').title()}.{words(1, 3, '.')}={pick.randint(0, 99999)}",
    ]
    makers += [
        lambda: str(UUID_TYPE(int=pick.getrandbits(128), version=4)),
        lambda: f"/{words(1, 3, '/')}/{UUID_TYPE(int=pick.getrandbits(128), version=4)}",
        lambda: f"{joined()}{pick.randint(1, 2030)}{joined().lower()}",
    ]
    while True:
        s = pick.choice(makers)()
        if len(s) >= 16 and any(c.isdigit() for c in s) and any(c.isalpha() for c in s):
            return s


def labelled_examples(n: int, seed: int = 5) -> list[tuple[str, int, int, int]]:
    """``text, start, end, secret``: ``n`` strings in plain sentences, half of them secrets."""
    pick, found = Random(seed), []
    for i in range(n):
        is_secret = i % 2
        s = secret(pick) if is_secret else harmless(pick)
        before, after = pick.choice(AROUND)
        text = " ".join(pick.choices(WORDS, k=pick.randint(0, 8))) + before
        found.append((text + s + after + " ".join(pick.choices(WORDS, k=8)), len(text), len(text) + len(s), is_secret))
    pick.shuffle(found)
    return found
