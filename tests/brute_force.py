"""Pure-Python reference implementation of the co-author network that enumerates every author pair."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import numpy as np


def by_name(person):
    """Return the tie-breaking sort key, surname first."""
    return person[::-1]


class PairNetwork:
    def __init__(self, authorships):
        self.teams = defaultdict(set)
        self.works = defaultdict(set)
        for name, last_name, doi in authorships:
            self.teams[doi].add((name, last_name))
            self.works[name, last_name].add(doi)
        self.weights = {person: Counter() for person in self.works}
        for authors in self.teams.values():
            for person, coauthor in permutations(authors, 2):
                self.weights[person][coauthor] += 1

    def search(self, source):
        """Return the BFS distance and shortest-path count from ``source`` to every reachable author."""
        distances = {source: 0}
        path_counts = Counter({source: 1})
        queue = [source]
        for person in queue:
            for coauthor, weight in self.weights[person].items():
                if coauthor not in distances:
                    distances[coauthor] = distances[person] + 1
                    queue.append(coauthor)
                if distances[coauthor] == distances[person] + 1:
                    path_counts[coauthor] += path_counts[person] * weight
        return distances, path_counts

    def betweenness(self):
        bfs_results = {person: self.search(person) for person in self.works}
        scores = dict.fromkeys(self.works, 0.0)
        for source, target in combinations(self.works, 2):
            (source_dist, source_counts), (target_dist, target_counts) = (
                bfs_results[source],
                bfs_results[target],
            )
            for person in source_dist.keys() & target_dist.keys() - {source, target}:
                if source_dist[person] + target_dist[person] == source_dist[target]:
                    scores[person] += (
                        source_counts[person]
                        * target_counts[person]
                        / source_counts[target]
                    )
        return scores

    def brandes(self):
        """Compute betweenness with a matrix form of Brandes' algorithm, fast enough for a few thousand authors."""
        node_ids = {person: index for index, person in enumerate(self.works)}
        weights = np.zeros((len(node_ids), len(node_ids)), np.float32)
        for person, coauthors in self.weights.items():
            weights[
                node_ids[person], [node_ids[coauthor] for coauthor in coauthors]
            ] = list(coauthors.values())
        path_counts = np.eye(len(node_ids), dtype=np.float32)
        levels = [path_counts > 0]
        while levels[-1].any():
            frontier_counts = (path_counts * levels[-1]) @ weights * (path_counts == 0)
            path_counts += frontier_counts
            levels.append(frontier_counts > 0)
        dependencies = np.zeros_like(path_counts)
        for level, next_level in reversed(list(pairwise(levels[1:-1]))):
            dependencies += (
                (next_level * (1 + dependencies) / np.maximum(path_counts, 1))
                @ weights
                * path_counts
                * level
            )
        return dict(zip(node_ids, dependencies.sum(axis=0, dtype=float) / 2))

    def core_numbers(self):
        degrees = {person: len(coauthors) for person, coauthors in self.weights.items()}
        cores, k = {}, 0
        while degrees:
            person = min(degrees, key=degrees.get)
            cores[person] = k = max(k, degrees.pop(person))
            for coauthor in self.weights[person].keys() & degrees.keys():
                degrees[coauthor] -= 1
        return cores

    def pagerank(self, n_iterations):
        n = len(self.works)
        scores = dict.fromkeys(self.works, 1 / n)
        for _ in range(n_iterations):
            dangling_mass = sum(
                score for person, score in scores.items() if not self.weights[person]
            )
            contributions = dict.fromkeys(self.works, dangling_mass / n)
            for person, coauthors in self.weights.items():
                for coauthor, weight in coauthors.items():
                    contributions[coauthor] += (
                        scores[person] * weight / coauthors.total()
                    )
            scores = {
                person: 0.15 / n + 0.85 * contribution
                for person, contribution in contributions.items()
            }
        return scores

    def modularity(self, labels):
        internal_weight, volumes = 0, Counter()
        for person, coauthors in self.weights.items():
            volumes[labels[person]] += coauthors.total()
            internal_weight += sum(
                weight
                for coauthor, weight in coauthors.items()
                if labels[coauthor] == labels[person]
            )
        total_weight = volumes.total()
        return internal_weight / total_weight - sum(
            (volume / total_weight) ** 2 for volume in volumes.values()
        )
