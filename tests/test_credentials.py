"""Test sign-in matching and credential audits against a naive reference implementation on decrypted accounts."""

from collections import Counter
from datetime import timedelta

from rollvault.jobs import audits, calls
from tests.support.campus import call, timestamp_at_minute
from tests.support.cipher import decrypt
from tests.support.tables import assert_rows, index_by_id, group_by, trim

MEMBERS = ["Admin", "Instructor", "TA", "Student"]


def get_stored_credentials(user):
    username = decrypt(user.username_encrypted)
    return username and username.rstrip(" ").lower(), decrypt(user.password_encrypted)


def typed_login(attempt):
    return attempt.username and trim(attempt.username).lower(), attempt.password


def resolve_sign_in(attempt, accounts_by_name):
    username, password = typed_login(attempt)
    if attempt.role is None and not (username and password):
        return "blank", None, None, None
    for role in MEMBERS if attempt.role is None else [attempt.role]:
        for user in accounts_by_name[username] if username is not None else []:
            stored_password = get_stored_credentials(user)[1]
            matches = password is not None and stored_password == password
            if user.role == role and (
                (stored_password == "" or not password) if role == "Guest" else matches
            ):
                return "signed_in", user.user_id, user.role, user.clearance_level
    return "no_match", None, None, None


def test_resolves_sign_ins(spark, data):
    accounts = group_by(
        sorted(data.users), lambda user: get_stored_credentials(user)[0]
    )
    expected = [
        (attempt.attempt_id, *resolve_sign_in(attempt, accounts))
        for attempt in data.sign_ins
    ]
    assert_rows(calls.resolve_sign_ins(spark, data.path), expected)


def test_detects_brute_force_sign_ins(spark, data):
    accounts = group_by(
        sorted(data.users), lambda user: get_stored_credentials(user)[0]
    )
    expected = []
    for attempts in group_by(
        data.sign_ins, lambda attempt: typed_login(attempt)[0]
    ).values():
        resolved = [
            (a.attempt_id, resolve_sign_in(a, accounts)[1], a.attempted_at)
            for a in attempts
        ]
        failure_times = [ts for _, user_id, ts in resolved if user_id is None]
        for attempt_id, user_id, ts in resolved:
            failures = sum(
                ts - timedelta(hours=1) <= failed_at < ts for failed_at in failure_times
            )
            expected += (
                [(attempt_id, user_id, ts, failures)]
                if user_id is not None and failures >= 3
                else []
            )
    assert_rows(audits.guessed_sign_ins(spark, data.path), expected)


def test_detects_calls_without_sign_in(spark, data):
    members = index_by_id(u for u in data.users if u.role in MEMBERS)
    attempts = group_by(data.sign_ins, typed_login)
    expected = []
    for entry in (entry for entry in data.access_log if entry.user_id in members):
        credentials = get_stored_credentials(members[entry.user_id])
        sign_in_times = [
            attempt.attempted_at
            for attempt in attempts[credentials]
            if None not in credentials
        ]
        last_sign_in_at = max(
            (ts for ts in sign_in_times if ts <= entry.called_at), default=None
        )
        if last_sign_in_at is None or entry.called_at - last_sign_in_at > timedelta(
            hours=12
        ):
            expected.append(
                (entry.call_id, entry.user_id, entry.called_at, last_sign_in_at)
            )
    assert_rows(audits.calls_without_sign_in(spark, data.path), expected)


def test_twelve_hour_sign_in_window_includes_both_bounds(spark, campus):
    # These credentials are synthetic.
    attempt = (
        1,
        timestamp_at_minute(0),
        None,
        "made-up-name-4",
        "made-up-password-4",
        None,
    )
    data = campus(
        sign_ins=[attempt],
        access_log=[
            call(minute, 4, "my_profile", minute) for minute in (-1, 0, 720, 721)
        ],
    )
    flagged_df = audits.calls_without_sign_in(spark, data.path).select(
        "call_id", "last_sign_in_at"
    )
    assert_rows(flagged_df, [(-1, None), (721, timestamp_at_minute(0))])


def test_detects_shared_credentials(spark, data):
    expected = []
    for finding, threshold, key_fn in (
        ("shared_username", 2, lambda username, password: (username,)),
        ("shared_login", 2, lambda username, password: (username, password)),
        ("common_password", 3, lambda username, password: (password or None,)),
    ):
        key_by_user = {
            user.user_id: key_fn(*get_stored_credentials(user)) for user in data.users
        }
        counts = Counter(key for key in key_by_user.values() if None not in key)
        expected += [
            (user, finding, counts[key])
            for user, key in key_by_user.items()
            if counts[key] >= threshold
        ]
    assert_rows(audits.audit_credentials(spark, data.path), expected)
