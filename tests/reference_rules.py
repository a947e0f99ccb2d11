"""A plain-Python statement of the line rules and the flat projection, used to check the Spark operators."""

from __future__ import annotations

import datetime as dt
import json
import re

WHITE = re.compile(r"[ \t\n\x0b\f\r]*")
INTEGER = re.compile(r"-?[0-9]+")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?")
MISSING = object()
INT64 = (-(2**63), 2**63 - 1)


def parse(line: str):
    """The parsed object, or None when the line is not exactly one JSON object."""
    try:
        value = json.loads(line, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def blank_or_missing(obj: dict, key: str) -> bool:
    value = obj.get(key, MISSING)
    return value is MISSING or value is None or (isinstance(value, str) and WHITE.fullmatch(value) is not None)


def as_int(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value if INT64[0] <= value <= INT64[1] else None
    if isinstance(value, str) and INTEGER.fullmatch(value):
        number = int(value)
        return number if INT64[0] <= number <= INT64[1] else None
    return None


def parse_instant(value):
    if not isinstance(value, str) or not ISO.fullmatch(value):
        return None
    text = value.replace("Z", "+00:00")
    head, _, rest = text.partition(".")
    if rest:
        digits = re.match(r"[0-9]+", rest).group(0)
        text = head + "." + (digits + "000000")[:6] + rest[len(digits):]
    try:
        parsed = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def errors(line: str, as_of: dt.datetime) -> list[str] | None:
    """Sorted rule names a line breaks; None for blank lines."""
    if WHITE.fullmatch(line):
        return None
    obj = parse(line)
    if obj is None:
        return ["malformed"]
    for key in ("actor", "repo", "payload"):
        value = obj.get(key, MISSING)
        if value is not MISSING and value is not None and not isinstance(value, dict):
            return ["malformed"]
    found = [f"{k}_missing" for k in ("id", "type", "created_at", "actor", "repo") if blank_or_missing(obj, k)]
    for parent in ("actor", "repo"):
        value = obj.get(parent)
        if isinstance(value, dict):
            ident = as_int(value.get("id"))
            if ident is None or ident < 0:
                found.append(f"{parent}_id_invalid")
    if not blank_or_missing(obj, "created_at"):
        instant = parse_instant(obj["created_at"])
        if instant is None:
            found.append("created_at_invalid")
        elif instant > as_of:
            found.append("created_at_future")
    return sorted(found)


def text(value):
    if value is None or isinstance(value, (dict, list)):
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value)


def flat(line: str) -> dict:
    """The flat columns of a valid line (labels and lineage aside)."""
    obj = parse(line)
    actor = obj.get("actor") if isinstance(obj.get("actor"), dict) else {}
    repo = obj.get("repo") if isinstance(obj.get("repo"), dict) else {}
    payload = obj.get("payload") if isinstance(obj.get("payload"), dict) else {}

    def boolean(value):
        return value if isinstance(value, bool) else None

    return {
        "event_id": text(obj.get("id")),
        "event_type": text(obj.get("type")),
        "created_at": parse_instant(obj.get("created_at")),
        "actor_id": as_int(actor.get("id")),
        "actor_login": text(actor.get("login")),
        "actor_display_login": text(actor.get("display_login")),
        "actor_gravatar_id": text(actor.get("gravatar_id")),
        "actor_url": text(actor.get("url")),
        "actor_avatar_url": text(actor.get("avatar_url")),
        "actor_type": text(actor.get("type")),
        "actor_site_admin": boolean(actor.get("site_admin")),
        "repo_id": as_int(repo.get("id")),
        "repo_name": text(repo.get("name")),
        "repo_url": text(repo.get("url")),
        "public": boolean(obj.get("public")),
        "payload_ref": text(payload.get("ref")),
        "payload_ref_type": text(payload.get("ref_type")),
        "payload_push_id": as_int(payload.get("push_id")),
        "payload_size": as_int(payload.get("size")),
        "payload_distinct_size": as_int(payload.get("distinct_size")),
        "payload_head": text(payload.get("head")),
        "payload_before": text(payload.get("before")),
    }
