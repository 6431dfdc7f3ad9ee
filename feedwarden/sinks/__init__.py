"""Output sinks. All writers are idempotent, so rerunning after an interruption does not create duplicate rows."""
