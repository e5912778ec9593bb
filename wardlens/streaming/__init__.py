"""Tables that are updated incrementally as events arrive.

Events can arrive days late and none may be dropped, so there are no watermarks. Each class consumes
a streaming DataFrame and commits every micro-batch atomically. Each ``stream_*`` function replays
a stored table through one of these classes, which is also how a live table is backfilled.
"""
