"""Registry of runnable jobs by name. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from creatorloom.plans.analytics import (
    audience,
    engagement,
    hashtags,
    identity,
    keywords,
    mentions,
    search_index,
)
from creatorloom.plans.discovery import handle_map, matching, roster, search
from creatorloom.plans.learning import (
    channel_match,
    inflation,
    niches,
    post_likes,
    segments,
)
from creatorloom.plans.operations import (
    archive,
    collection,
    contacts,
    dashboard,
    feeds,
    keyword_lists,
    monitoring,
    publish,
    reconciliation,
    refresh,
    requests,
    retention,
    schema_drift,
)
from creatorloom.plans.platforms import instagram, instagram_load, tiktok, x, youtube
from creatorloom.streaming import discovery, health, profiles, videos

_JOBS = (
    search.serp_result_blocks,
    search.follower_label_counts,
    search.profile_link_handles,
    search.discover_creators,
    search.keyword_top_creators,
    matching.match_youtube_handles,
    matching.match_tiktok_handles,
    matching.match_x_handles,
    matching.x_link_handles,
    handle_map.discover_and_match_handles,
    handle_map.handle_map_changes,
    handle_map.keyword_match_coverage,
    roster.roster_handles,
    instagram.instagram_response_status,
    instagram.instagram_business_accounts,
    instagram.instagram_profile_rows,
    instagram.instagram_recent_posts,
    instagram.instagram_profile_posts,
    instagram_load.instagram_load_users,
    instagram_load.instagram_load_posts,
    instagram_load.instagram_weekly_backfill,
    tiktok.tiktok_load_users,
    tiktok.tiktok_load_posts,
    tiktok.tiktok_profile_rows,
    tiktok.tiktok_post_blocks,
    youtube.youtube_load_channels,
    youtube.youtube_load_videos,
    youtube.youtube_channel_rows,
    youtube.youtube_recent_uploads,
    youtube.youtube_video_stats,
    x.x_load_accounts,
    x.x_load_tweets,
    x.x_tweet_rows,
    refresh.refresh_all_platforms,
    refresh.load_rejects,
    feeds.post_upsert_change_feed,
    feeds.unified_post_feed,
    publish.publish_tables_to_database,
    dashboard.creator_dashboard_tables,
    contacts.creator_contact_directory,
    search_index.creator_search_index,
    reconciliation.reconcile_roster_loads,
    archive.archive_landed_fetches,
    retention.retire_stored_rows,
    keyword_lists.keyword_list_discovery,
    requests.search_request_frontier,
    requests.lookup_request_frontier,
    requests.video_stats_request_batches,
    requests.roster_refresh_queue,
    monitoring.stored_table_audit,
    monitoring.instagram_load_funnel,
    monitoring.dormant_creators,
    schema_drift.payload_field_coverage,
    schema_drift.page_element_coverage,
    collection.instagram_failure_causes,
    collection.renamed_roster_accounts,
    collection.youtube_upload_pickup,
    collection.follower_floor_errors,
    audience.creator_cross_platform_reach,
    audience.profile_change_history,
    audience.follower_growth_daily,
    audience.video_view_velocity,
    audience.followers_at_post_time,
    engagement.latest_posts_per_user,
    engagement.engagement_rate_ranking,
    engagement.follower_tier_benchmarks,
    engagement.posting_cadence,
    engagement.posting_time_performance,
    engagement.breakout_posts,
    engagement.approx_like_quantiles,
    hashtags.hashtag_monthly_trends,
    hashtags.similar_creators_by_hashtags,
    hashtags.approx_frequent_hashtags,
    mentions.mention_edges,
    mentions.mention_pagerank,
    mentions.mention_hops,
    mentions.mention_communities,
    identity.similar_handle_candidates,
    identity.creator_identity_clusters,
    keywords.approx_keyword_reach,
    channel_match.learned_youtube_match,
    post_likes.learned_post_likes,
    niches.learned_creator_keyword,
    segments.learned_creator_segments,
    inflation.inflated_audience_scores,
    inflation.inflation_audit_agreement,
    discovery.stream_discover_creators,
    profiles.stream_instagram_upsert,
    profiles.stream_delivery_outcomes,
    profiles.stream_follower_jumps,
    health.stream_fetch_health_hourly,
    health.stream_retry_sessions,
    videos.stream_youtube_stats_join,
)

JOBS = {job.__name__: job for job in _JOBS}
