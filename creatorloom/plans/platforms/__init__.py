"""Parse each platform's payloads and load them into keyed user and post tables."""
