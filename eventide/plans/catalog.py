"""All named jobs, for command-line runs and tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventide.plans import arrival, clickstream, custom, ingest, sensors, sessions, text, windows
from eventide.streaming import jobs as streams
from eventide.streaming import patterns, stateful, versions
from eventide.streaming import windows as swindows

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "window_report": windows.window_report,
    "tumbling_section_dwell": windows.tumbling_section_dwell,
    "sliding_section_dwell": windows.sliding_section_dwell,
    "window_totals": windows.window_totals,
    "window_rollup": windows.window_rollup,
    "multi_key_reports": windows.multi_key_reports,
    "detect_bots": windows.detect_bots,
    "bot_free_section_dwell": windows.bot_free_section_dwell,
    "variable_slide_windows": windows.variable_slide_windows,
    "ingestion_time_windows": windows.ingestion_time_windows,
    "view_dwell": clickstream.view_dwell,
    "long_reads": clickstream.long_reads,
    "section_prefix_filter": clickstream.section_prefix_filter,
    "section_dwell_report": clickstream.section_dwell_report,
    "section_activity": clickstream.section_activity,
    "section_total_last_sub": clickstream.section_total_last_sub,
    "dwell_by_topic": clickstream.dwell_by_topic,
    "merge_count": clickstream.merge_count,
    "observe_feed_counters": clickstream.observe_feed_counters,
    "route_by_device": swindows.route_by_device_job,
    "distinct_keywords": clickstream.distinct_keywords,
    "distinct_sections": clickstream.distinct_sections,
    "view_page_pairs": clickstream.view_page_pairs,
    "view_page_urls": clickstream.view_page_urls,
    "same_page_pair_counts": clickstream.same_page_pair_counts,
    "page_author_enrichment": clickstream.page_author_enrichment,
    "author_daily_dwell": clickstream.author_daily_dwell,
    "prior_page": clickstream.prior_page,
    "views_ordered_by_topic": clickstream.views_ordered_by_topic,
    "reader_view_sequences": clickstream.reader_view_sequences,
    "union_distinct_feeds": clickstream.union_distinct_feeds,
    "union_all_feeds": clickstream.union_all_feeds,
    "except_all_feeds": clickstream.except_all_feeds,
    "except_distinct_feeds": clickstream.except_distinct_feeds,
    "partition_by_expression": clickstream.partition_by_expression,
    "daily_unique_readers_approx": clickstream.daily_unique_readers_approx,
    "dwell_quantiles_approx": clickstream.dwell_quantiles_approx,
    "top_pages_by_dwell": clickstream.top_pages_by_dwell,
    "section_hourly_readers": clickstream.section_hourly_readers,
    "referrer_section_mix": clickstream.referrer_section_mix,
    "reader_retention": clickstream.reader_retention,
    "next_page_suggestions": clickstream.next_page_suggestions,
    "revision_readership": clickstream.revision_readership,
    "front_page_to_long_read": clickstream.front_page_to_long_read,
    "running_dwell_sum": streams.running_dwell_sum_job,
    "count_window_sums": arrival.count_window_sums,
    "sliding_count_sums": arrival.sliding_count_sums,
    "discount_pair_average": arrival.discount_pair_average,
    "classify_lateness": arrival.classify_lateness,
    "late_row_report": arrival.late_row_report,
    "late_window_updates": arrival.late_window_updates,
    "marker_progress": arrival.marker_progress,
    "periodic_progress": arrival.periodic_progress,
    "flag_stale_rows": arrival.flag_stale_rows,
    "flag_out_of_order": arrival.flag_out_of_order,
    "count_or_window_end_panes": arrival.count_or_window_end_panes,
    "subscriber_sessions": sessions.subscriber_sessions,
    "session_entry_exit_pages": sessions.session_entry_exit_pages,
    "session_dwell_quantiles": sessions.session_dwell_quantiles,
    "machine_gap_sessions": sessions.machine_gap_sessions,
    "explicit_session_counts": sessions.explicit_session_counts,
    "count_or_idle_sums": sessions.count_or_idle_sums,
    "count_or_deadline_sums": sessions.count_or_deadline_sums,
    "threshold_alerts": sensors.threshold_alerts,
    "sensor_rule_alerts": streams.sensor_rule_alerts_job,
    "machine_alert_rates": sensors.machine_alert_rates,
    "machine_alert_episodes": sensors.machine_alert_episodes,
    "machine_window_join": sensors.machine_window_join,
    "reassemble_events": sensors.reassemble_events,
    "section_window_join_total": sensors.section_window_join_total,
    "discounted_prices": stateful.discounted_prices_job,
    "hard_braking": patterns.hard_braking_job,
    "machine_fault_warnings": patterns.machine_fault_warnings_job,
    "hourly_hashtag_counts": text.hourly_hashtag_counts,
    "frequent_hashtags": text.frequent_hashtags,
    "trending_hashtags": text.trending_hashtags,
    "word_count": text.word_count,
    "ingest_feed_files": ingest.ingest_feed_files,
    "ingest_marked_feed": ingest.ingest_marked_feed,
    "ingest_slide_feed": ingest.ingest_slide_feed,
    "upsert_articles": ingest.upsert_articles,
    "clean_view_table": ingest.clean_view_table,
    "nightly_view_load": ingest.nightly_view_load,
    "publish_feed_by_ip": ingest.publish_feed_by_ip,
    "feed_window_report": streams.feed_window_report_job,
    "union_feed_windows": streams.union_feed_windows_job,
    "streaming_topic_totals": streams.streaming_topic_totals_job,
    "streaming_hashtag_counts": streams.streaming_hashtag_counts_job,
    "stream_long_reads": streams.stream_long_reads_job,
    "processing_time_windows": streams.processing_time_windows_job,
    "map_with_state": versions.map_with_state_job,
    "flush_idle_windows": stateful.flush_idle_windows_job,
    "map_rows": custom.map_rows,
    "flat_map_rows": custom.flat_map_rows,
    "map_partitions": custom.map_partitions,
    "reduce_groups": custom.reduce_groups,
    "combine_reduce": custom.combine_reduce,
    "apply_window": custom.apply_window,
}
