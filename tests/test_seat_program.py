"""Test the seat allocation solver against an exhaustive search."""

from collections import Counter
from itertools import combinations, product

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from ticketlens.allocation.seat_program import solve_seat_allocation

SIZE = 3
TOPICS = range(3)
TOPIC_SETS = [topics for count in (1, 2, 3) for topics in combinations(TOPICS, count)]


def max_staffable_tickets(profiles: Counter, demand: list[int], limit: int) -> int:
    """Return the most tickets that can be staffed. Staffing is feasible iff no topic subset exceeds its seat capacity."""

    def is_feasible(ticket_counts: tuple[int, ...]) -> bool:
        return all(
            SIZE * sum(ticket_counts[topic] for topic in topics)
            <= sum(
                n * min(limit, sum(ticket_counts[t] for t in topics if t in skills))
                for skills, n in profiles.items()
            )
            for topics in TOPIC_SETS
        )

    return sum(
        next(
            filter(
                is_feasible,
                sorted(product(*(range(n + 1) for n in demand)), key=sum, reverse=True),
            )
        )
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(TOPIC_SETS), min_size=1, max_size=9).map(Counter),
    st.lists(st.integers(1, 24), min_size=3, max_size=3),
    st.sampled_from([5, 20]),
)
def test_allocation_is_feasible_and_within_one_ticket_per_topic_of_optimum(
    profiles, demand, limit
):
    profiles_pdf = pd.DataFrame(
        [
            (str(skills), topic, members, demand[topic])
            for skills, members in profiles.items()
            for topic in skills
        ],
        columns=["profile", "topic_id", "members", "waiting"],
    )
    solution = solve_seat_allocation(
        profiles_pdf.assign(
            pool_size=profiles_pdf.groupby("topic_id").members.transform("sum")
        ),
        SIZE,
        limit,
    )
    seats = solution.end - solution.start
    seats_per_topic = seats.groupby(solution.topic_id).sum()
    ticket_counts = seats_per_topic // SIZE
    assert (seats >= 0).all() and (seats_per_topic % SIZE == 0).all()
    assert (solution.end <= limit * solution.members).all()
    assert (seats <= solution.members * solution.topic_id.map(ticket_counts)).all()
    assert all(count <= demand[topic] for topic, count in ticket_counts.items())
    assert ticket_counts.sum() >= 0.999 * max_staffable_tickets(
        profiles, demand, limit
    ) - len(ticket_counts)
