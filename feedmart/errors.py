"""Exceptions raised by the library. Invalid lines are handled as data rather than raised as errors."""


class FeedmartError(Exception):
    """Base class for all feedmart exceptions."""


class MissingMasterDataError(FeedmartError):
    """A master data row required by a flow, such as the distributor or a default, does not exist."""


class MalformedDatesError(FeedmartError):
    """The feed contains unparseable dates and strict date validation is enabled."""


class ChangedFilesError(FeedmartError):
    """Files have changed since they were loaded, or since an interrupted load started."""


class NoCompleteDeliveryError(FeedmartError):
    """No delivery was complete, so the landed feed is still the previous one and must not be reloaded."""


class WarehouseError(FeedmartError):
    """The warehouse is missing, was modified by another writer, or is in an invalid state for the operation."""
