"""Texts that tests build."""

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def prose(seed: int, n: int) -> str:
    """Made-up words without repeated sequences of any length."""
    return " ".join(f"{WORDS[(k * 7 + seed) % 20]}{seed}x{k}" for k in range(n))
