"""COVID-19 reports: rates, peaks, daily totals and vaccination progress by location and date."""
