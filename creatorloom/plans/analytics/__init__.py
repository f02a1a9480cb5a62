"""Reports on audiences, engagement, hashtags, mentions and identities."""
