"""Brute-force reference implementations of the models, on lists of (user, business, stars) in line order."""

import math
import random
from fractions import Fraction
from itertools import combinations_with_replacement
from statistics import correlation, fmean


def generate_rating_log(
    seed: int, n_users: int = 25, n_businesses: int = 14
) -> list[tuple]:
    """Generate ratings with sparse to dense user histories, duplicate pairs and inexact floating-point stars."""
    rng = random.Random(seed)
    log = [
        (f"u{user}", f"b{business}", rng.choice([1.0, 2.0, 3.3, 3.3, 4.1, 5.0]))
        for user in range(n_users)
        for business in rng.choices(
            range(n_businesses), k=rng.choice([1, 2, 3, 5, 8, 30])
        )
    ]
    rng.shuffle(log)
    return log


def clamp_stars(value: float) -> float:
    return sorted([1.0, value, 5.0])[1]


class ReferenceModel:
    def __init__(self, log: list[tuple]):
        self.log = log
        self.current = {(user, business): stars for user, business, stars in log}
        self.users = sorted({user for user, _ in self.current})
        self.businesses = sorted({business for _, business in self.current})
        self.overall = fmean(stars for *_, stars in log) if log else 3.77
        self.mean = {
            b: fmean(stars for _, business, stars in log if business == b)
            for b in self.businesses
        }
        self.raters = {
            b: [user for user in self.users if (user, b) in self.current]
            for b in self.businesses
        }

    def history(self, user: str) -> list[str]:
        return [
            business for business in self.businesses if (user, business) in self.current
        ]

    def similarity(self, a: str, b: str) -> tuple[int, float]:
        co_ratings = [
            (self.current[user, a], self.current[user, b])
            for user in self.raters[a]
            if (user, b) in self.current
        ]
        xs, ys = ([Fraction(str(pair[i])) for pair in co_ratings] for i in (0, 1))
        if len(co_ratings) * sum(x * y for x, y in zip(xs, ys, strict=True)) == sum(
            xs
        ) * sum(ys):
            return len(co_ratings), 0.0
        return len(co_ratings), correlation(*zip(*co_ratings, strict=True))

    def similarity_table(self) -> list[tuple]:
        rows = [
            (a, b, *self.similarity(a, b))
            for a, b in combinations_with_replacement(self.businesses, 2)
        ]
        return [row for row in rows if row[2] >= 2]

    def score(self, user: str, business: str) -> tuple[str, float]:
        """Return the scoring strategy and the predicted rating."""
        history = self.history(user)
        match bool(history), business in self.mean:
            case False, False:
                return "both_new", self.overall
            case False, True:
                return "new_user", fmean([self.mean[business], self.overall], [7, 3])
            case True, False:
                return "new_business", fmean(
                    [fmean(self.current[user, b] for b in history), self.overall],
                    [7, 3],
                )
        weights = [
            max(r, 0) * math.log(1 + n, 6)
            for n, r in (self.similarity(business, b) for b in history)
        ]
        offset = (
            fmean([self.current[user, b] - self.mean[b] for b in history], weights)
            if any(weights)
            else 0
        )
        return "cf", clamp_stars(
            self.mean[business]
            + offset * min(1, math.log(1 + len(self.raters[business]), 51))
        )
