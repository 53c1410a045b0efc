"""Registry of streaming jobs, keyed by name."""

from closebook.streaming.downloads import ThrottleEpisodes, VendorIngest
from closebook.streaming.gains import LivePortfolioValues, RefreshedGains, RunningGains
from closebook.streaming.job import FeedJob
from closebook.streaming.relative_strength import RelativeStrength
from closebook.streaming.sealed_weeks import FinalizedWeeklyReport
from closebook.streaming.update_log import FeedLateness, UpdateLog
from closebook.streaming.weekly import WeeklyBars, WeeklyDropAlerts

FEED_JOBS: dict[str, type[FeedJob]] = {
    "feed_lateness": FeedLateness,
    "portfolio_values": LivePortfolioValues,
    "refreshed_gains": RefreshedGains,
    "relative_strength": RelativeStrength,
    "running_gains": RunningGains,
    "sealed_weekly_report": FinalizedWeeklyReport,
    "throttle_episodes": ThrottleEpisodes,
    "update_log": UpdateLog,
    "vendor_ingest": VendorIngest,
    "weekly_bars": WeeklyBars,
    "weekly_drop_alerts": WeeklyDropAlerts,
}
