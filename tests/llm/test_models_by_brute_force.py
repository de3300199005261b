"""The trained operators' own mathematics, compared with plain searches on small rows."""

import itertools
import random

import numpy as np
import pytest

from duescope.llm import html_extraction, language_id, quality_classifier, url_filter


@pytest.mark.parametrize("good_share", [0.5, 0.2])
def test_descent_reaches_the_optimum(good_share):
    """No other weights near or far have a smaller regularised hinge loss."""
    pick = np.random.default_rng(3)
    rows = [np.unique(pick.integers(0, 40, 12)) for _ in range(60)]
    good = pick.random(60) < good_share
    ratios = quality_classifier.log_count_ratios(rows, good)
    scaled_back, constant = quality_classifier.dual_coordinate_descent(rows, good, ratios, passes=3_000)
    weights = np.divide(scaled_back, ratios, out=np.zeros_like(ratios), where=ratios != 0)
    x = np.zeros((60, quality_classifier.BUCKETS + 1))
    for i, row in enumerate(rows):
        x[i, row], x[i, -1] = ratios[row] / np.sqrt(len(row)), 1
    x, at = x[:, [*range(40), -1]], np.append(weights[:40], constant)
    sign, cost = np.where(good, 1, -1), len(good) / (2 * np.where(good, good.sum(), (~good).sum()))

    def loss(w):
        return w @ w / 2 + cost @ np.maximum(0, 1 - sign * (x @ w))

    best = loss(at)
    for _ in range(2_000):  # the loss is convex: where no step lowers it, it is lowest
        assert loss(at + pick.normal(size=len(at)) * 10.0 ** pick.uniform(-4, 0)) >= best - 1e-6


def test_ratios_are_those_of_the_shares():
    rows, good = [np.array([1, 2]), np.array([1]), np.array([2, 3])], np.array([True, True, False])
    ratios = quality_classifier.log_count_ratios(rows, good)
    size = quality_classifier.BUCKETS
    assert ratios[1] == pytest.approx(np.log((3 / (3 + size)) / (1 / (2 + size))))
    assert ratios[3] == pytest.approx(np.log((1 / (3 + size)) / (2 / (2 + size))))


def test_address_probabilities_equal_plain_counts():
    urls = [b"http://ab.org/a1", b"https://ab.org/b-2", b"ab?x=1", b"http://zz/%41"]
    symbols, order = url_filter.SYMBOLS, url_filter.ORDER
    texts = []
    for url in urls:
        rest = url.split(b"://", 1)[-1].decode().lower()
        texts.append([url_filter.ALPHABET.index("/")] * (order - 1) + [url_filter.ALPHABET.index(c) for c in rest])
    windows = [tuple(t[i:i + order]) for t in texts for i in range(len(t) - order + 1)]

    def probability(before, symbol, weight=4.0):
        """Each order leans on the one below it."""
        p = 1 / symbols
        for length in range(order):
            given = before[len(before) - length:]
            seen = [w[-1] for w in windows if w[order - 1 - length:-1] == given]
            p = (seen.count(symbol) + weight * p) / (len(seen) + weight)
        return p

    found = np.concatenate([url_filter.grams(u) for u in urls])
    logs = url_filter.log_probabilities(np.bincount(found, minlength=symbols ** order).astype(np.float32))
    assert [int(g) for g in found] == [int(np.ravel_multi_index(w, [symbols] * order)) for w in windows]
    table = logs.reshape([symbols] * order)
    for window in [*set(windows), (0, 1, 2, 3), (*windows[0][1:], 5)]:
        assert np.exp(table[window]) == pytest.approx(probability(window[:-1], window[-1]), rel=1e-4)
    assert np.allclose(np.exp(table).sum(axis=-1), 1, atol=1e-3)


def test_mixture_is_the_likeliest_of_a_grid():
    pick = np.random.default_rng(5)
    given = pick.dirichlet(np.full(30, 0.3), size=3) + 1e-4
    counts = np.round(1_000 * np.array([0.6, 0.3, 0.1]) @ given)
    shares, likelihood = language_id.LanguageModel._shares(given, counts, rounds=300)
    steps = np.linspace(0, 1, 101)
    grid = {(a, b, 1 - a - b): np.log(np.maximum([a, b, 1 - a - b] @ given, 1e-300)) @ counts
            for a, b in itertools.product(steps, steps) if a + b <= 1}
    best = max(grid, key=grid.get)
    assert np.abs(shares - best).max() < 0.03 and shares.sum() == pytest.approx(1)
    assert likelihood >= grid[best] - 0.5


@pytest.mark.parametrize("seed", range(12))
def test_content_is_the_stretch_with_the_greatest_sum(seed):
    """Made-up pages without an article element or headings (which join what follows them),
    against every stretch."""
    pick = random.Random(seed)
    tags = ["div", "p", "li", "td", "dd"]
    html = "".join(f"<{(t := pick.choice(tags))}>" + " ".join(f"w{i}x{k}" for k in range(pick.randint(0, 6))) + f"</{t}>"
                   for i in range(14))
    scores = html_extraction.ContentScores({**{t: pick.uniform(0, 1) for t in tags}, **{f"<{t}>": pick.uniform(0, 1) for t in tags}})
    page = html_extraction.pieces(html)
    value = [scores.of(p) for p in page]
    sums = {(i, j): sum(value[i:j]) for i in range(len(page)) for j in range(i + 1, len(page) + 1)}
    i, j = max(sums, key=sums.get)
    text = " ".join(p.text for p in page[i:j] if p.text is not None) if sums[i, j] > 0 else ""
    assert html_extraction.main_text(html, scores) == text
