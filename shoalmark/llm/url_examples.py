"""A small seed dataset of labelled URLs for bootstrapping the URL model.

All URLs are synthetic and use reserved example domains. Each has a subject keyword in its host or
path, either alone or combined with a random name. All other components are sampled from the same
distribution for both labels, so the subject is the only signal the model can learn.
"""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Gambling, pharmacy spam, adult content, ads and tracking, piracy, phishing and prize scams.
UNWANTED_SUBJECTS = """
    casino online-casino poker slots jackpot roulette free-spins deposit-bonus bets betting odds
    pills cheap-pills viagra cialis no-prescription
    xxx porn escort-girls escorts sexcams hookup
    ads adserver popup-ads banner-ads click-track ad-tracker affiliate-click pixel.gif
    torrent warez keygen cracked full-movie-free
    verify-account login-verify confirm-password account-suspended
    claim-prize you-won prize-winner lottery free-bitcoin crypto-giveaway
""".split()

# Reference, news, education, software, health, shopping and hobbies, followed by hard negatives.
WANTED_SUBJECTS = """
    encyclopedia dictionary library museum history atlas archive articles
    news gazette weather radio council sport-results reviews
    college university lectures lessons science journal courses
    docs install releases forum manual code help my-account
    clinic hospital nutrition recipes first-aid
    shop bakery bicycles furniture market tickets savings
    chess gardening hiking theatre movies football photography gallery videos games
    alphabet diabetes better tibet roads downloads threads beads pillows caterpillars
    adult-education essex issue-tracker soundtracks webserver keyboard nutcracker cryptography
    free-patterns literary-prizes time-slots specialist girls-league
""".split()

_DOMAINS = ("example", "test", "example.com", "example.net", "example.org")
_SUBDOMAINS = ("", "", "www.", "m.", "blog.")
_LANGUAGES = ("en", "de", "es", "fr", "it", "pt")


def _random_name(rng: Random) -> str:
    """Generate a pronounceable nonsense name."""
    syllable_parts = (
        [*"bcdfghklmnprstvw", "th", "st", "sh"],
        "aeeiou",
        ["", "", *"nrlst"],
    )
    return "".join(
        rng.choice(options) for options in syllable_parts * rng.randint(1, 3)
    )


def _random_url(subject: str, rng: Random) -> str:
    site = _random_name(rng)
    page_id = rng.randrange(10_000)
    path = rng.choice(["", _random_name(rng), f"{rng.choice(_LANGUAGES)}/{page_id}"])
    if rng.random() < 0.5:
        parts = rng.choice([[subject], [site, subject], [subject, site]])
        site = "-".join(parts).replace("-", rng.choice(["", "-"]))
    else:
        path = "/".join(filter(None, rng.sample([path, subject], 2)))
    suffix = rng.choice(["", "", "/", ".html", ".php"]) if path else ""
    return (
        f"https://{rng.choice(_SUBDOMAINS)}{site}.{rng.choice(_DOMAINS)}/{path}{suffix}"
    )


def generate_seed_labels(spark: SparkSession, per_subject: int = 16) -> DataFrame:
    """Generate deterministic (``url``, ``blocked``) rows, ``per_subject`` for each subject.

    URLs with only a random name and no subject are also included and labelled as allowed, one for
    each blocked URL.
    """
    rng, labels = Random(0), {}
    for _ in range(per_subject):
        names = [_random_name(rng) for _ in UNWANTED_SUBJECTS]
        for subjects, blocked in (
            (UNWANTED_SUBJECTS, True),
            (WANTED_SUBJECTS + names, False),
        ):
            labels |= {_random_url(subject, rng): blocked for subject in subjects}
    return spark.createDataFrame(
        pa.table({"url": [*labels], "blocked": [*labels.values()]})
    )
