"""Format feed identifiers as lookup keys, and ids as document numbers."""

ITEM_KEY_WIDTH = 6
BRICK_WIDTH = 3
DIRECTORY_KEY_WIDTH = 8
ORDER_NUMBER_WIDTH = 20
SHIPMENT_NUMBER_WIDTH = 10


def item_key(item_number: str) -> str:
    """Zero-pad an item number to six digits. Out-of-range numbers stay as is, since truncation could match another item."""
    as_string = f"CAST({item_number} AS string)"
    return f"IF({item_number} >= 0 AND {item_number} < {10**ITEM_KEY_WIDTH}, lpad({as_string}, {ITEM_KEY_WIDTH}, '0'), {as_string})"


def customer_key(customer_number: str) -> str:
    """Format a customer number as an unpadded crosswalk key."""
    return f"CAST({customer_number} AS string)"


def directory_key(key: str) -> str:
    """Zero-pad a customer key to match the distributor's directory."""
    return f"lpad({key}, {DIRECTORY_KEY_WIDTH}, '0')"


def brick_number(region: str) -> str:
    """Zero-pad a sales territory number to match the geography table."""
    return f"lpad({region}, {BRICK_WIDTH}, '0')"


def order_number(order_id: str) -> str:
    """Derive the warehouse order number from an order id."""
    return f"left(CAST({order_id} AS string), {ORDER_NUMBER_WIDTH})"


def shipment_number(order_id: str) -> str:
    """Derive the shipment number from an order id."""
    return f"left(CAST({order_id} AS string), {SHIPMENT_NUMBER_WIDTH})"
