"""Exceptions that callers can catch and handle."""


class LinkloomError(Exception):
    """Base class for all errors raised explicitly by this library."""


class SettingsError(LinkloomError):
    """A job setting is missing, unknown or invalid."""


class NotFoundError(LinkloomError):
    """A table, field, sheet or export does not exist under the given name."""


class NameCollisionError(LinkloomError):
    """Distinct names map to the same column or table name."""

    def __init__(self, collisions: dict[str, list[str]]):
        self.collisions = collisions
        super().__init__(
            "; ".join(
                f"{names} collide as {name!r}" for name, names in collisions.items()
            )
        )


class TypeDriftError(LinkloomError):
    """A column changed to a type that is incompatible with its existing values."""


class InvalidMergeKeyError(LinkloomError):
    """A merge key is null or duplicated."""


class PublishError(LinkloomError):
    """A new version could not replace the current one."""


class SizeLimitError(LinkloomError):
    """Data that must stay small, such as metadata, exceeds its size limit."""
