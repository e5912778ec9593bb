from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.compare import row_multiset, make_df
from wardlens.operators.visits import (
    VISIT_GROUP_KEYS,
    VisitRule,
    merge_visits,
    select_stays,
)
from wardlens.sources.schemas import FACT_TABLE, SCHEMAS

stays = st.lists(
    st.tuples(
        st.sampled_from([None, 0, 11]),
        st.sampled_from([None, 1, 1, 1, 2]),
        st.none() | st.integers(-1, 300),
        st.integers(-1, 40),
        st.integers(1, 2),
    ),
    min_size=30,
    max_size=80,
)


def reference_visits(events, rule):
    groups = defaultdict(list)
    for key, _, _, location, staff, role, _, duration, day, start, _ in events:
        if duration > 0 and start is not None:
            groups[day, location, staff].append((start, key, duration, role))
    for group_key, group_stays in groups.items():
        visits, previous = [], None
        for start, _, duration, role in sorted(
            group_stays, key=lambda stay: (-stay[0], stay[1])
        ):
            is_same_visit = (
                None not in (previous, group_key[2]) and previous[0] - start < rule.gap
            )
            if rule.same_role:
                is_same_visit = (
                    is_same_visit and role is not None and role == previous[1]
                )
            if not is_same_visit:
                visits.append([])
            visits[-1].append((start, start - duration, duration))
            previous = start - duration, role
        for visit in visits:
            starts, ends, durations = zip(*visit)
            yield (
                *group_key,
                max(starts),
                min(starts),
                min(ends),
                sum(durations),
                len(visit),
            )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(stays, st.sampled_from([0, 10, 20]), st.booleans())
def test_merge_visits_matches_reference(spark, generated_stays, gap, same_role):
    events = [
        (key, 1, 1, 1, staff, role, None, duration, 20131120, start, 1)
        for key, (staff, role, start, duration, copies) in enumerate(generated_stays)
        for _ in range(copies)
    ]
    rule = VisitRule(gap, same_role=same_role)
    visits = merge_visits(
        select_stays(make_df(spark, events, SCHEMAS[FACT_TABLE])), rule
    )
    metric_columns = "start_key", "last_start_key", "end_key", "duration", "stay_count"
    assert row_multiset(visits.select(*VISIT_GROUP_KEYS, *metric_columns)) == Counter(
        reference_visits(events, rule)
    )
