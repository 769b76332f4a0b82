"""Structured Streaming jobs that incrementally update stored tables as changes, geometries and roads arrive."""

from wayleave.streaming import accounts, changes, takings

# Maps each output table to its source table and a function of (registry, feed, store) that starts the stream.
STREAMS = {
    "registry_state": (
        "registry_changes",
        lambda _, feed, store: changes.start_registry_state_stream(feed, store),
    ),
    "change_activity": (
        "registry_changes",
        lambda _, feed, store: changes.start_change_activity_stream(feed, store),
    ),
    "change_bursts": (
        "registry_changes",
        lambda _, feed, store: changes.start_change_bursts_stream(feed, store),
    ),
    "open_faults": ("registry_changes", accounts.follow_open_faults),
    "owner_balances": ("registry_changes", accounts.follow_owner_balances),
    "field_takings": ("field_geom", takings.follow_field_outlines),
    "road_takings": ("road", takings.follow_road_releases),
}
