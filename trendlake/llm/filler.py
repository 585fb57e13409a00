"""Synthetic placeholder text that lets models learn layout and format without learning a real vocabulary."""

from random import Random

_SYLLABLES = "a an ber ci do ent er ga ho in is ke la men ne o on pa qui ra sch ta tion u ver é ñ ü".split()
_STOP_WORDS = "a and as at by de der for in is it la of on the to und was with".split()


def words(rng: Random, min_count: int, max_count: int) -> str:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return " ".join(generate_word() for _ in range(rng.randint(min_count, max_count)))


def sentences(rng: Random, min_count: int, max_count: int) -> str:
    return " ".join(
        f"{words(rng, 2, 18).capitalize()}."
        for _ in range(rng.randint(min_count, max_count))
    )
