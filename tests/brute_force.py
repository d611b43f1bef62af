"""Brute-force reference implementations of the computations that cannot be expressed in SQL."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import pairwise
from statistics import fmean

import numpy as np

Places = Mapping[str, tuple[float, float]]


def _haversine_km(origin: np.ndarray, destinations: np.ndarray) -> np.ndarray:
    (lat, lon), (lats, lons) = np.radians(origin), np.radians(destinations).T
    haversine = (
        np.sin((lats - lat) / 2) ** 2
        + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    )
    return np.rint(2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1))) * 1e9) / 1e9


def nearest_neighbours(
    locations: Places, k: int, max_km: float
) -> list[tuple[str, str]]:
    coordinates = np.array(list(locations.values()))
    pairs = []
    for name, origin in zip(locations, coordinates):
        ranked = sorted(zip(_haversine_km(origin, coordinates), locations))
        pairs += [
            (name, neighbour)
            for km, neighbour in ranked
            if km <= max_km and neighbour != name
        ][:k]
    return pairs


def networks(locations: Places, max_km: float) -> dict[str, str]:
    """Map each location to the smallest name in its connected component."""
    names = sorted(locations)
    coordinates = np.array([locations[name] for name in names])
    component_by_name = {}
    for start in range(len(names)):
        frontier = [start]
        while frontier:
            index = frontier.pop()
            if names[index] not in component_by_name:
                component_by_name[names[index]] = names[start]
                latitude_band = np.flatnonzero(
                    np.abs(coordinates[:, 0] - coordinates[index, 0]) <= max_km / 100
                )
                frontier.extend(
                    latitude_band[
                        _haversine_km(coordinates[index], coordinates[latitude_band])
                        <= max_km
                    ]
                )
    return component_by_name


def page_rank(lines: Iterable[list[str]], iterations: int = 15) -> dict[str, float]:
    edge_weights = Counter()
    out_degree = Counter()
    words = set()
    for line in lines:
        words.update(line)
        edge_weights.update(pairwise(line))
        out_degree.update(line[:-1])
    scores = dict.fromkeys(words, 1 / len(words))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            words,
            sum(scores[word] for word in words if not out_degree[word]) / len(words),
        )
        for (source, target), weight in edge_weights.items():
            contributions[target] += scores[source] * weight / out_degree[source]
        scores = {
            word: 0.15 / len(words) + 0.85 * contribution
            for word, contribution in contributions.items()
        }
    return scores


def year_effects(
    means: list[tuple[str, int, int, float]],
) -> list[tuple[int, int, float]]:
    """Fit year effects to ``(station, year, month, mean)`` rows and return ``(year, row count, effect)`` rows."""

    def mean_by_key(pairs: Iterable[tuple]) -> dict:
        groups = defaultdict(list)
        for key, value in pairs:
            groups[key].append(value)
        return {key: fmean(values) for key, values in groups.items()}

    counts = Counter(year for _, year, _, _ in means)
    effects = dict.fromkeys(counts, 0.0)
    for _ in range(10):
        baselines = mean_by_key(
            ((station, month), mean - effects[year])
            for station, year, month, mean in means
        )
        effects = mean_by_key(
            (year, mean - baselines[station, month])
            for station, year, month, mean in means
        )
    return [
        (year, counts[year], effect - fmean(effects.values()))
        for year, effect in effects.items()
    ]


def heat_events(waves: list, locations: Places, cell_degrees: int) -> list[tuple]:
    """Merge concurrent heat waves in the same or adjacent grid cells into events by pairwise comparison."""

    def are_connected(left, right) -> bool:
        row_diff, col_diff = np.abs(
            np.subtract(
                *(
                    np.floor_divide(locations[w.station], cell_degrees)
                    for w in (left, right)
                )
            )
        )
        is_nearby = row_diff <= 1 and min(col_diff, 360 / cell_degrees - col_diff) <= 1
        return (
            is_nearby
            and left.start_date <= right.end_date
            and right.start_date <= left.end_date
        )

    events = []
    for wave in waves:
        connected_events = [
            event
            for event in events
            if any(are_connected(wave, other) for other in event)
        ]
        events = [event for event in events if event not in connected_events] + [
            sum(connected_events, [wave])
        ]
    return [
        (
            min(wave.start_date for wave in event),
            max(wave.end_date for wave in event),
            len({wave.station for wave in event}),
            sum(wave.day_count for wave in event),
            max(wave.peak_temp for wave in event),
            min(event, key=lambda wave: (-wave.peak_temp, wave.station)).station,
        )
        for event in events
    ]
