"""The linear program that ``sharing`` solves for each connected component of topics.

Each row is a (profile, topic) pair, and its decision variable is the number of seats (team positions) per profile
member in that topic. The objective is to maximise the seats filled, subject to three constraints: no engineer
exceeds the limit, no topic exceeds its demand, and no engineer has more seats in a topic than it has staffed tickets.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pandas as pd

_OPTIMALITY_GAP = 1e-3
_CONVERGENCE_CHECK_INTERVAL = 100
_EPSILON = 1e-6


def solve_seat_allocation(pdf: pd.DataFrame, size: int, limit: int) -> pd.DataFrame:
    """Allocate an integer number of seats to each row, as the range [``start``, ``end``) of its profile's seats."""
    pdf = pdf.sort_values(["profile", "topic_id"], ignore_index=True)
    program = _LinearProgram(pdf, size, limit)
    seats = _round_solution(
        program.seats_for_whole_tickets(program.optimise()), program
    )
    end = pd.Series(seats).groupby(program.profile).cumsum().to_numpy()
    capacity = limit * pdf["members"].to_numpy()
    return pdf.drop(columns=["waiting", "pool_size"]).assign(
        start=np.minimum(end - seats, capacity), end=np.minimum(end, capacity)
    )


class _LinearProgram:
    """Array representation of the linear program, with profiles and topics indexed from 0."""

    def __init__(self, pdf: pd.DataFrame, size: int, limit: int) -> None:
        self.size, self.limit = size, limit
        self.profile = pd.factorize(pdf["profile"])[0]
        self.topic = pd.factorize(pdf["topic_id"])[0]
        self.members = pdf["members"].to_numpy(float)
        self.pool = self.per_topic(1.0)
        self.room = (
            limit * np.bincount(self.profile, self.members) / np.bincount(self.profile)
        )
        self.demand = np.minimum(
            self.per_topic(pdf["waiting"] / pdf["pool_size"]), limit * self.pool / size
        )

    def per_topic(self, per_member: np.ndarray | float) -> np.ndarray:
        """Sum a per-member value by topic, weighted by each row's member count."""
        return np.bincount(self.topic, self.members * per_member)

    def optimise(self) -> np.ndarray:
        """Run primal-dual gradient steps (Pock and Chambolle, 2011) until the duality gap is within tolerance.

        ``cap`` is the maximum number of seats per member in a topic. Four dual variables increase while their
        constraint is violated: ``load_dual`` for a profile over the limit, ``demand_dual`` for a topic over its
        demand, ``cap_dual`` for a row over its cap and ``coverage_dual`` for a cap over the staffed ticket count.
        """
        topic = self.topic
        profile = self.profile
        pool = self.pool
        size = self.size
        step = self.limit / 2
        skill_counts = np.bincount(profile)
        seats, cap_dual = np.zeros((2, len(topic)))
        cap, demand_dual, coverage_dual = np.zeros((3, len(pool)))
        load_dual = np.zeros(len(skill_counts))
        for iteration in count(1):
            gradient = (
                1 - load_dual[profile] - (demand_dual - coverage_dual)[topic] - cap_dual
            )
            next_seats = np.maximum(seats + step / 4 * gradient, 0)
            next_cap = np.maximum(
                cap
                + step / 2 * (self.per_topic(cap_dual) - size * coverage_dual) / pool,
                0,
            )
            extrapolated_seats = 2 * next_seats - seats
            extrapolated_cap = 2 * next_cap - cap
            seats = next_seats
            cap = next_cap
            filled = self.per_topic(extrapolated_seats)

            load_dual = np.maximum(
                load_dual
                + (np.bincount(profile, extrapolated_seats) - self.limit)
                / (step * skill_counts),
                0,
            )
            demand_dual = np.maximum(
                demand_dual + (filled - size * self.demand) / (step * pool), 0
            )
            coverage_dual = np.maximum(
                coverage_dual + (size * extrapolated_cap - filled) / (2 * step * pool),
                0,
            )
            cap_dual = np.maximum(
                cap_dual + (extrapolated_seats - extrapolated_cap[topic]) / (2 * step),
                0,
            )

            if iteration % _CONVERGENCE_CHECK_INTERVAL == 0:
                scaled_seats = (
                    seats
                    / np.maximum(np.bincount(profile, seats) / self.limit, 1)[profile]
                )
                if self.tickets(scaled_seats).sum() + _OPTIMALITY_GAP >= (
                    1 - _OPTIMALITY_GAP
                ) * self.upper_bound(load_dual):
                    return scaled_seats

    def tickets(self, seats: np.ndarray) -> np.ndarray:
        """Return how many tickets each topic can staff with ``seats``, with no engineer twice on the same ticket."""
        tickets = np.minimum(self.demand, self.per_topic(seats) / self.size)
        for _ in range(self.size):
            saturated = seats > tickets[self.topic] + _EPSILON
            open_seats = np.maximum(self.size - self.per_topic(saturated), 0)
            bound = np.divide(
                self.per_topic(seats * ~saturated),
                open_seats,
                out=tickets.copy(),
                where=open_seats > 0,
            )
            tickets = np.minimum(tickets, bound)
        return tickets

    def upper_bound(self, load_dual: np.ndarray) -> float:
        """Return the dual bound: the value of all capacity plus each ticket's profit with its cheapest team."""
        cost_order = np.argsort(load_dual[self.profile])
        topic = self.topic[cost_order]
        members = self.members[cost_order]
        offsets = pd.Series(members).groupby(topic).cumsum().to_numpy() - members
        team_cost = np.bincount(
            topic,
            np.clip(self.size - offsets, 0, members)
            * load_dual[self.profile[cost_order]],
        )
        profit = np.maximum(self.size - team_cost, 0) * (self.pool >= self.size)
        return (self.room @ load_dual + self.demand @ profit) / self.size

    def seats_for_whole_tickets(self, seats: np.ndarray) -> np.ndarray:
        """Return each row's total seats across its members, scaled down so every topic fills only complete teams."""
        tickets = np.floor(self.tickets(seats) + _EPSILON)
        seats = np.minimum(seats, tickets[self.topic])
        return (
            self.members
            * seats
            * (self.size * tickets / np.maximum(self.per_topic(seats), _EPSILON))[
                self.topic
            ]
        )


def _round_solution(seats: np.ndarray, program: _LinearProgram) -> np.ndarray:
    """Round each value up or down, preserving topic totals and keeping every profile within its capacity.

    Rows are edges of a bipartite graph between profiles (nodes from 0 up) and topics (from -2 down). Adding each
    profile's slack as an edge to node -1 gives every node an integer sum, so the fractional edges form cycles.
    Shifting seats along a cycle makes one of its edges integral.
    """
    slack = np.maximum(program.room - np.bincount(program.profile, seats), 0)
    row_edges = zip(
        program.profile.tolist(), (-2 - program.topic).tolist(), strict=True
    )
    graph = _FractionalGraph(
        [*row_edges, *((profile, -1) for profile in range(len(slack)))],
        [*seats, *slack],
    )
    for node, edges in graph.fractional.items():
        while edges:
            graph.make_an_edge_whole(node)
    return np.rint(graph.values[: len(seats)]).astype(np.int64)


class _FractionalGraph:
    """A weighted graph that tracks, for each node, the incident edges whose values are still fractional."""

    def __init__(self, endpoints: list[tuple[int, int]], values: list[float]) -> None:
        self.ends, self.values = endpoints, values
        self.fractional: dict[int, dict[int, None]] = defaultdict(dict)
        for edge, value in enumerate(values):
            self._set(edge, value)

    def make_an_edge_whole(self, node: int) -> None:
        """Follow fractional edges from ``node`` to find a cycle, then shift value along it to round one edge."""
        path, visited = [], {}
        while node not in visited:
            visited[node] = len(path)
            next_edge = next(
                (
                    edge
                    for edge in reversed(self.fractional[node])
                    if not path or edge != path[-1]
                ),
                None,
            )
            if next_edge is None:
                # A node can be left with a single fractional edge only through floating-point error.
                self._set(path[-1], round(self.values[path[-1]]))
                return
            path.append(next_edge)
            u, v = self.ends[next_edge]
            node = v if node == u else u
        cycle = [
            (edge, 1 if i % 2 else -1) for i, edge in enumerate(path[visited[node] :])
        ]
        delta = min((-sign * self.values[edge]) % 1 for edge, sign in cycle)
        for edge, sign in cycle:
            self._set(edge, self.values[edge] + sign * delta)

    def _set(self, edge: int, value: float) -> None:
        self.values[edge] = value
        for node in self.ends[edge]:
            if _EPSILON < value % 1 < 1 - _EPSILON:
                self.fractional[node][edge] = None
            else:
                self.fractional[node].pop(edge, None)
