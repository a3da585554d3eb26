"""Made-up prose for the corpus tests."""

from __future__ import annotations

import random

WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu", "ver", "sa") for b in ("n", "rt", "ss", "l") for c in ("a", "o", "en")]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(30)).translate(str.maketrans("0123456789", "abcdefghij"))
                    for _ in range(n))
