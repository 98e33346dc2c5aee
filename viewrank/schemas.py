"""Explicit schemas for inputs and stored tables. Schema inference is never used."""

VIEW_REQUESTS = "request_id bigint, received_at timestamp, body string"
VIEW_EVENTS = "user_id string, video_id string, owner_id string, viewed_at timestamp, arrived_at timestamp"
TOPIC_RECORDS = "msg_partition int, msg_offset bigint, appended_at timestamp, msg_key binary, msg_value binary"

# The all-time total is named views_count; the per-window count is named view_count.
TOTALS = "video_id string, views_count bigint"
WINDOW_COUNTS = (
    "start_time timestamp, end_time timestamp, video_id string, view_count bigint"
)
COUNT_UPDATES = f"epoch_id bigint, {WINDOW_COUNTS}"
COUNT_FEED = f"feed_id bigint, {WINDOW_COUNTS}"
COUNT_EXPORT = "line_id bigint, video_id string, start_time string, end_time string, view_count string"

BOARD_ENTRIES = "board_key string, video_id string, score bigint"
WEIGHTED_ITEMS = "item string, weight bigint"
TOPK_CALLS = "call_id bigint, asked_at timestamp, k int, period_name string"

WINDOW = ("start_time", "end_time")
WINDOW_AND_VIDEO = (*WINDOW, "video_id")
ID_COLUMNS = ("user_id", "video_id", "owner_id")

# Maximum length of a video id in the totals table, in code points.
MAX_STORED_ID_LENGTH = 255
