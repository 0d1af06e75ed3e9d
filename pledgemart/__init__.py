"""Analytics for a membership platform, where patrons pay creators through monthly pledges."""

__version__ = "0.1.0"
