"""Compare Markov removal effects with re-solving the chain after removing each link."""

from collections import defaultdict

import numpy as np
import pytest

from linkledger.journeys.queries import markov_removal_effects
from tests.compare import expected_rows


def conversion_probability(journeys, removed_label=None):
    start, converted, lost = range(3)
    labels = sorted({label for journey in journeys for label in journey["path"]})
    dst_index = {
        label: lost if label == removed_label else i
        for i, label in enumerate(labels, 3)
    }
    src_index = {label: i for i, label in enumerate(labels, 3)}
    counts = np.zeros((len(labels) + 3,) * 2)
    for journey in journeys:
        src_states = [start, *map(src_index.get, journey["path"])]
        dst_states = [
            *map(dst_index.get, journey["path"]),
            converted if journey["converted"] else lost,
        ]
        np.add.at(counts, (src_states, dst_states), 1)
    transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.linalg.inv(np.eye(len(counts)) - transition_matrix)[start, converted]


def test_removal_effects(spark, tangle_dir, crowded):
    by_site, expected = defaultdict(list), {}
    for journey in expected_rows("visitor_journeys", tangle_dir):
        by_site[journey["site"]].append(journey)
    for site, journeys in by_site.items():
        base_prob, conversions = conversion_probability(journeys), sum(
            journey["converted"] for journey in journeys
        )
        removal_probs = {
            label: conversion_probability(journeys, label)
            for row in journeys
            for label in row["path"]
        }
        effects = {label: 1 - prob / base_prob for label, prob in removal_probs.items()}
        for label, effect in effects.items():
            credit = conversions * effect / sum(effects.values())
            expected[site, label] = pytest.approx(
                (base_prob, removal_probs[label], effect, credit), abs=1e-10
            )
    assert len(by_site) > 1
    assert {
        row[:2]: row[2:] for row in markov_removal_effects(spark, tangle_dir).collect()
    } == expected
