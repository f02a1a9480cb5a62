"""Creator discovery, cross-platform matching and analytics over landed social-media data."""

__version__ = "0.1.0"
