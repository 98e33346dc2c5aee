"""Pure-Python reference implementation of the payload and ranking rules, to verify Spark output."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

ID_FIELDS = ("user_id", "video_id", "owner_id")
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = 7 * DAY

_RFC3339_PATTERN = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)(?:\.(\d+))?(?:Z|([+-])(\d\d):(\d\d))",
    re.ASCII | re.IGNORECASE,
)


def _reject_json_constant(constant: str):
    raise ValueError(constant)


class _RawNumber(float):
    """A float that preserves its original JSON literal."""

    def __init__(self, text: str) -> None:
        self.text = text


def _parse_json_int(text: str) -> int | _RawNumber:
    return _RawNumber(text) if text == "-0" else int(text)


_JSON_DECODER = json.JSONDecoder(
    parse_constant=_reject_json_constant,
    parse_float=_RawNumber,
    parse_int=_parse_json_int,
)


def parse_rfc3339(text) -> datetime | None:
    match = _RFC3339_PATTERN.fullmatch(text) if isinstance(text, str) else None
    if match is None:
        return None
    *datetime_parts, fraction, sign, hours, minutes = match.groups("0")
    if int(hours) > 23 or int(minutes) > 59:
        return None
    try:
        local_time = datetime(
            *map(int, datetime_parts), int(fraction.ljust(6, "0")[:6])
        )
    except ValueError:
        return None
    offset = timedelta(hours=int(hours), minutes=int(minutes))
    return local_time + offset if sign == "-" else local_time - offset


def extract_string_ids(payload: dict | None) -> tuple[str, str, str]:
    values = ((payload or {}).get(name) for name in ID_FIELDS)
    return tuple(value if isinstance(value, str) else "" for value in values)


def validate_request(
    body: str | None,
) -> tuple[str | None, tuple[str, str, str] | None]:
    """Return ``(rejection_reason, None)`` for an invalid body, otherwise ``(None, ids)``."""
    try:
        payload, _ = _JSON_DECODER.raw_decode((body or "").lstrip(" \t\r\n"))
    except ValueError:
        return "malformed", None
    payload = {} if payload is None else payload
    if not isinstance(payload, dict):
        return "not_object", None
    if not all(isinstance(payload.get(name), str | None) for name in ID_FIELDS):
        return "bad_id", None
    if (
        payload.get("timestamp") is not None
        and parse_rfc3339(payload["timestamp"]) is None
    ):
        return "bad_timestamp", None
    return None, extract_string_ids(payload)


def parse_record_object(value: bytes | None) -> dict | None:
    try:
        payload = _JSON_DECODER.decode((value or b"").decode())
    except ValueError:
        return None
    return payload if isinstance(payload, dict) else None


def get_field_text(payload: dict | None, name: str) -> str | None:
    value = (payload or {}).get(name)
    if isinstance(value, str | None):
        return value
    if isinstance(value, _RawNumber):
        return value.text
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_view_time(payload: dict | None) -> datetime | None:
    value = (payload or {}).get("timestamp")
    if type(value) is int:
        try:
            return datetime(1970, 1, 1) + timedelta(seconds=value)
        except OverflowError:
            return None
    return parse_rfc3339(value) or parse_rfc3339(f"{value}T00:00:00Z")


def parse_timestamped_views(
    records: list[tuple],
) -> list[tuple[datetime, str, datetime]]:
    """Parse records into ``(appended_at, video_id, viewed_at)``, skipping any with a null field."""
    payloads = (
        (appended_at, parse_record_object(value))
        for _, _, appended_at, _, value in records
    )
    views = (
        (ts, get_field_text(payload, "video_id"), parse_view_time(payload))
        for ts, payload in payloads
    )
    return [view for view in views if None not in view]


def drop_late_views(views: list[tuple]) -> list[tuple]:
    """Replay views in daily batches, dropping those whose hourly window the watermark has closed."""
    on_time_views, max_event_time = [], None
    for day in sorted({arrived_at.date() for arrived_at, _, _ in views}):
        batch = [view for view in views if view[0].date() == day]
        on_time_views += [
            view
            for view in batch
            if max_event_time is None
            or floor_to_window(view[2], HOUR) + 2 * HOUR > max_event_time
        ]
        max_event_time = max(
            [viewed_at for _, _, viewed_at in batch]
            + ([max_event_time] if max_event_time else [])
        )
    return on_time_views


def floor_to_window(timestamp: datetime, duration: timedelta) -> datetime:
    return timestamp - (timestamp - datetime(2024, 1, 1)) % duration


def count_tumbling_windows(views: list[tuple], duration: timedelta) -> Counter:
    windowed_views = (
        (floor_to_window(viewed_at, duration), video_id)
        for _, video_id, viewed_at in views
    )
    return Counter(
        (start, start + duration, video_id) for start, video_id in windowed_views
    )


def count_sliding_windows(
    views: list[tuple], duration: timedelta = HOUR, slide: timedelta = MINUTE
):
    counts = Counter()
    for (start, _, video_id), count in count_tumbling_windows(views, slide).items():
        for offset in range(duration // slide):
            counts[
                start - offset * slide, start - offset * slide + duration, video_id
            ] += count
    return counts


def compute_updated_totals(stored_totals: list[tuple], records: list[tuple]) -> dict:
    totals = dict(stored_totals)
    for *_, value in records:
        video_id = extract_string_ids(parse_record_object(value))[1]
        if len(video_id) <= 255 and totals.setdefault(video_id, 0) is not None:
            totals[video_id] += 1
    return totals


def counts_to_rows(counts: dict) -> list[tuple]:
    return [(*key, count) for key, count in counts.items()]


def top_k_per_group(counts: dict, k: int) -> list[tuple]:
    """Return each group's top k as ``(*group, rank, member, count)``; the larger ID wins ties."""
    groups = defaultdict(list)
    for (*group, member), count in counts.items():
        groups[tuple(group)].append((count, member.encode(), member))
    return [
        (*group, rank, member, count)
        for group, entries in groups.items()
        for rank, (count, _, member) in enumerate(sorted(entries, reverse=True)[:k], 1)
    ]
