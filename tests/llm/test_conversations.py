"""Conversation repair against a search over all edits. All turns here are made up for the tests."""

import heapq
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm.conversations import faults, repair, repair_conversations

ROLES = st.sampled_from(["system", "user", "assistant", "tool", " ", ""])
TEXTS = st.sampled_from(["", " ", "a.", "b?", "c", "d! ", "e..."])


def cheapest(turns):
    """Uniform-cost search over (turns used, role letters so far), with no grammar but the final pattern."""
    heap = [(0, "", 0, "", ())]
    best = None
    while heap:
        cost, audit, used, letters, out = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if not re.fullmatch("s?(ua)*u?", letters):
            continue
        if used == len(turns) and re.fullmatch("(s?(ua)+)?", letters) and (not best or (cost, audit) < best[:2]):
            best = cost, audit, list(out)
        if best is None or cost < best[0]:
            for role in ("user", "assistant"):
                heapq.heappush(heap, (cost + 5, audit + "I", used, letters + role[0], (*out, (role, ""))))
        if used < len(turns):
            role, text, fault = turns[used]
            heapq.heappush(heap, (cost + 2, audit + "D", used + 1, letters, out))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                for edit, new, price in (("K", role, 0), ("R", "user", 1), ("R", "assistant", 1)):
                    if new[:1] in ("s", "u", "a"):
                        heapq.heappush(heap, (cost + price + extra, audit + edit, used + 1, letters + new[:1], (*out, (new, text))))
    return best


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(ROLES, TEXTS), max_size=6))
def test_repair_is_the_cheapest_of_all(turns):
    marked = [(*t, f) for t, f in zip(turns, faults(turns))]
    assert repair(marked) == cheapest(marked)


def test_conversations_with_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hello.", "x"), (1, 1, "assistant", "Hi.", "x"), (1, 1, "assistant", "Hi.", "x"), (1, 4, "user", "And", "x"),
        (2, None, None, None, "x"), (2, None, "user", "", "x"), (None, 1, "assistant", "So.", None),
    ]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, cost string")
    got = {r.conv_id: r for r in repair_conversations(df).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 1, 1, 4, "KKDD")
    assert [tuple(m) for m in one.messages] == [("user", "Hello."), ("assistant", "Hi.")]
    assert (got[2].gaps, got[2].blank, got[2].audit, got[2].messages) == (0, 2, "DD", [])
    assert got[None].audit == "D"
    assert repair_conversations(df.limit(0)).count() == 0


def test_long_conversation(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(20_000)]
    got = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert got.cost == 0 and got.audit == "K" * 20_000 and len(got.messages) == 20_000
