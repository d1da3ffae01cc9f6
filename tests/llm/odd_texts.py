"""Texts made up for the tests: odd ones, and random ones with words in common."""

import random

ODD = ["", " ", "a  b", "x ", " x", "\n\n x", "▁ a▁b", "<s></s> <0x41>", "a<|endoftext|>b", "it's 'S", "x \x1c y", "🎉 中é", "\x00"]


def random_texts(n, seed=1):
    pick = random.Random(seed)
    pieces = [" ", " ", " ", "\n", "\t", "  ", "the", "There", "'s", "12", "é", "!?", "🎉", "中文", "token", "ization", "_", "İ", "Σ", "é"]
    return ["".join(pick.choices(pieces, k=pick.randint(0, 60))) for _ in range(n)]
