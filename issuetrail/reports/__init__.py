"""Read-only reports on a tracker's backlog, flow metrics and activity."""
