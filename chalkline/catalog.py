"""Registry of all jobs and reports, keyed by name."""

from chalkline.plans.dashboard import (
    from_files,
    gym_page,
    insights,
    publishing,
    requests,
    widgets,
)
from chalkline.plans.forecast import examples, prediction, training
from chalkline.plans.history import audits, compaction, corrections, lateness, transfer
from chalkline.plans.registry import upkeep
from chalkline.plans.repair import from_files as file_repair
from chalkline.plans.repair import reports, series, steps
from chalkline.plans.scraping import extraction, ingest, monitoring
from chalkline.streaming import archive, windows
from chalkline.streaming import forecasts as live_forecasts
from chalkline.streaming import ingest as live_ingest
from chalkline.streaming import readings as live_readings
from chalkline.streaming import repair as live_repair

JOBS = {
    job.__name__: job
    for job in (
        ingest.ingest_scrapes,
        ingest.merge_scrapes_into_log,
        ingest.attach_weather,
        extraction.dispatch_readings,
        extraction.plug_in_scraper,
        extraction.extract_json_gauge,
        extraction.extract_pointer_gauge,
        extraction.extract_bar_areas,
        extraction.extract_hall_board,
        extraction.extract_capacity_counters,
        extraction.extract_framed_gauge,
        monitoring.snap_runs_to_slots,
        monitoring.scrape_health,
        monitoring.run_schedule_audit,
        monitoring.board_hall_inventory,
        upkeep.load_gym_files,
        upkeep.upsert_gym_registry,
        upkeep.resolve_endpoints,
        upkeep.unregistered_names,
        transfer.load_csv_logs,
        transfer.load_occupancy_log,
        transfer.unify_log_schemas,
        transfer.export_log_csv,
        corrections.purge_zero_readings,
        corrections.backfill_failed_weather,
        corrections.merge_gym_spellings,
        compaction.compact_log,
        audits.duplicate_keys,
        audits.null_counts,
        audits.layout_mismatches,
        audits.overnight_window_rows,
        audits.outage_spans,
        audits.stuck_gauges,
        lateness.lateness_profile,
        series.repair_series,
        file_repair.repair_from_files,
        series.resample_series,
        series.repair_area_series,
        steps.slot_grid,
        steps.missing_slots,
        steps.off_grid_rows,
        steps.add_missing_slots,
        steps.fill_null_readings,
        steps.remove_off_grid,
        reports.repair_report,
        reports.repair_recovery_check,
        publishing.refresh_dashboard,
        from_files.dashboard_from_files,
        gym_page.one_gym_page,
        publishing.publish_day_series,
        publishing.publish_weekday_profile,
        requests.answer_day_requests,
        requests.answer_weekday_requests,
        requests.next_slot_of_visits,
        requests.view_request_counts,
        widgets.gym_selector_list,
        widgets.gym_map_points,
        widgets.recent_days_coverage,
        widgets.latest_reading_per_gym,
        widgets.nearby_quieter_gyms,
        widgets.day_series_wide,
        widgets.weekday_profile_wide,
        widgets.queue_weather_profile,
        insights.quietest_slots,
        insights.usual_opening_hours,
        insights.today_versus_usual,
        insights.city_slot_load,
        insights.occupancy_by_weather,
        insights.approx_occupancy_bands,
        insights.approx_reporting_gyms,
        examples.build_feature_vocabulary,
        examples.training_features,
        examples.export_training_set,
        examples.export_libsvm,
        examples.forecast_features,
        examples.vocabulary_gaps,
        training.train_occupancy_model,
        training.train_deep_model,
        training.train_on_repaired_series,
        training.backtest_forecast,
        training.boosting_error_curve,
        prediction.forecast_next_slot,
        prediction.forecast_rest_of_day,
        prediction.forecast_with_best_model,
        prediction.answer_forecast_requests,
        prediction.score_history,
        live_ingest.stream_ingest_scrapes,
        live_readings.stream_log_to_slots,
        live_readings.stream_slot_means,
        live_readings.stream_latest_reading,
        live_readings.stream_weekday_profile,
        live_readings.stream_corrected_log,
        windows.stream_closed_windows,
        archive.stream_archive_captures,
        archive.replay_archive,
        live_repair.stream_off_grid_split,
        live_repair.stream_repair_days,
        live_forecasts.stream_forecasts,
    )
}
