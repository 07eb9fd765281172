"""Exceptions raised by the library."""


class InputError(ValueError):
    """An input is invalid, for example because it is missing columns or is also the output."""


class NoUsableCity(InputError):
    """No city centres remain after invalid rows are filtered out."""


class HistoryTooLongError(InputError):
    """A user's message count exceeds the size limit of the user mart's travel array."""

    def __init__(self, user_id: int, messages: int):
        super().__init__(
            f"user {user_id} has {messages:,} messages, which is too many for one travel_array;"
            " run refresh with --separate-history to store the histories as a table of their own"
        )


class RefreshError(RuntimeError):
    """A refresh failed before all of its marts were written."""

    def __init__(self, failed: str, stored: list[str]):
        super().__init__(
            f"the refresh stopped at {failed}; stored: {', '.join(stored) or 'none'}"
        )
        self.failed = failed
        self.stored = stored
