"""Reference DuckDB SQL that computes the expected results of the COVID queries from the input tables."""

_DOSES = """CASE WHEN regexp_full_match(trim(new_vaccinations, ' '), '[+-]?[0-9]+')
                 THEN TRY_CAST(trim(new_vaccinations, ' ') AS BIGINT) END"""

_PANEL_RANK = (
    "rank() OVER (ORDER BY location NULLS FIRST, date NULLS FIRST) AS sort_rank"
)

DEATHS_SORTED = f"""
    SELECT iso_code, continent, location, date, population, total_cases, new_cases, total_deaths,
           new_deaths, received_at, {_PANEL_RANK}
    FROM covid_deaths"""

VACCINATIONS_SORTED = f"""
    SELECT iso_code, continent, location, date, new_vaccinations, received_at, {_PANEL_RANK}
    FROM covid_vaccinations"""

CORE_COLUMNS = "SELECT location, date, total_cases, new_cases, total_deaths, population FROM covid_deaths"

DEATH_PERCENTAGE = """
    SELECT location, date, total_cases, total_deaths,
           total_deaths / nullif(total_cases, 0) * 100 AS death_percentage
    FROM covid_deaths WHERE contains(lower(location), 'states')"""

PERCENT_INFECTED = """
    SELECT location, date, population, total_cases,
           total_cases / nullif(population, 0) * 100 AS percent_population_infected
    FROM covid_deaths"""

INFECTION_PEAKS = """
    SELECT location, population, max(total_cases) AS highest_infection_count,
           max(total_cases / nullif(population, 0) * 100) AS percent_population_infected
    FROM covid_deaths GROUP BY ALL"""

RANKED_INFECTION_PEAKS = f"""
    SELECT *, rank() OVER (ORDER BY percent_population_infected DESC NULLS LAST) AS sort_rank
    FROM ({INFECTION_PEAKS})"""

_MAX_DEATHS_TEMPLATE = """
    SELECT {place}, max(total_deaths) AS total_death_count,
           rank() OVER (ORDER BY max(total_deaths) DESC NULLS LAST) AS sort_rank
    FROM covid_deaths WHERE continent IS NOT NULL GROUP BY {place}"""

DEATHS_BY_LOCATION = _MAX_DEATHS_TEMPLATE.format(place="location")

DEATHS_BY_CONTINENT = _MAX_DEATHS_TEMPLATE.format(place="continent")

_DEATH_RATE_TEMPLATE = """
    SELECT {place}, sum(people) AS population, sum(deaths) AS total_death_count,
           sum(deaths) / sum(people) * 100 AS percent_population_dead,
           rank() OVER (ORDER BY percent_population_dead DESC) AS sort_rank
    FROM (SELECT first({place} ORDER BY reports DESC, {place}) AS {place}, max(people) AS people, max(deaths) AS deaths
          FROM (SELECT upper(trim(location)) AS country, {place}, count(*) AS reports,
                       max(population) AS people, max(total_deaths) AS deaths
                FROM covid_deaths WHERE continent IS NOT NULL AND location IS NOT NULL GROUP BY ALL)
          GROUP BY country)
    WHERE people > 0 AND deaths IS NOT NULL GROUP BY {place}"""

DEATH_RATE_BY_LOCATION = _DEATH_RATE_TEMPLATE.format(place="location")

DEATH_RATE_BY_CONTINENT = _DEATH_RATE_TEMPLATE.format(place="continent")

_DAILY_TOTALS_TEMPLATE = """
    SELECT date, sum(new_cases) AS day_cases, sum(new_deaths) AS day_deaths,
           if(day_cases = 0, 0, day_deaths / day_cases * 100) AS death_percentage
    FROM covid_deaths WHERE continent IS NOT NULL AND {condition} GROUP BY date"""

GLOBAL_DAILY = _DAILY_TOTALS_TEMPLATE.format(condition="true")

DAILY_BY_LOCATION_PREFIX = _DAILY_TOTALS_TEMPLATE.format(
    condition="starts_with(lower(location), 'nig')"
)

TYPED_VACCINATIONS = f"""
    SELECT location, date, new_vaccinations, {_DOSES} AS doses,
           CASE WHEN doses IS NOT NULL THEN 'ok'
                WHEN coalesce(trim(new_vaccinations, ' '), '') = '' THEN 'missing'
                ELSE 'invalid' END AS status
    FROM covid_vaccinations"""

JOIN_KEY_AUDIT = """
    SELECT location, date, count(*) FILTER (side = 'deaths') AS deaths_rows,
           count(*) FILTER (side = 'vaccinations') AS vaccination_rows,
           CASE WHEN location IS NULL OR date IS NULL THEN 'null_key'
                WHEN vaccination_rows = 0 THEN 'deaths_only'
                WHEN deaths_rows = 0 THEN 'vaccinations_only'
                WHEN deaths_rows + vaccination_rows > 2 THEN 'repeated' END AS problem
    FROM (SELECT location, date, 'deaths' AS side FROM covid_deaths
          UNION ALL SELECT location, date, 'vaccinations' FROM covid_vaccinations)
    GROUP BY location, date HAVING problem IS NOT NULL"""

JOINED_REPORTS = """
    SELECT covid_deaths.continent, location, date, population, new_vaccinations
    FROM covid_deaths JOIN covid_vaccinations USING (location, date)
    WHERE covid_deaths.continent IS NOT NULL"""

TOTAL_VACCINATIONS = f"""
    SELECT *, TRY_CAST(sum({_DOSES}) OVER (PARTITION BY location) AS BIGINT) AS total_people_vaccinated
    FROM ({JOINED_REPORTS})"""

_CUMULATIVE_DOSES = f"sum({_DOSES}) OVER (PARTITION BY location ORDER BY date)"

_PERCENT_VACCINATED_EXPR = "rolling_people_vaccinated::DOUBLE / nullif(population::DOUBLE, 0) * 100 AS percent_vaccinated"

RUNNING_VACCINATIONS = f"""
    SELECT *, TRY_CAST({_CUMULATIVE_DOSES} AS BIGINT) AS rolling_people_vaccinated FROM ({JOINED_REPORTS})"""

PERCENT_VACCINATED = (
    f"SELECT *, {_PERCENT_VACCINATED_EXPR} FROM ({RUNNING_VACCINATIONS})"
)

PERCENT_VACCINATED_IN_RANGE = f"""
    SELECT *, {_PERCENT_VACCINATED_EXPR}
    FROM ({RUNNING_VACCINATIONS}
          WHERE location = 'Velmora' AND date BETWEEN DATE '2020-01-01' AND DATE '2021-12-30')"""

TYPED_PERCENT_VACCINATED = f"""
    WITH totals AS (SELECT *, {_DOSES}::HUGEINT AS doses, {_CUMULATIVE_DOSES} AS total FROM ({JOINED_REPORTS})),
    stored AS (
        SELECT continent, location, date::TIMESTAMP AS date, round(population)::DECIMAL(18, 0) AS population,
               doses::DECIMAL(18, 0) AS new_vaccinations, total::DECIMAL(18, 0) AS rolling_people_vaccinated
        FROM totals
        WHERE greatest(length(continent), length(location)) <= 255 AND coalesce(abs(population), 0) < 1e18
          AND greatest(abs(doses), abs(total), 0) < 1000000000000000000)
    SELECT *, {_PERCENT_VACCINATED_EXPR} FROM stored"""

LATEST_REPORTS = """
    SELECT iso_code, continent, location, date, population, total_cases, new_cases, total_deaths,
           new_deaths, received_at
    FROM covid_deaths WHERE location IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location, date
        ORDER BY received_at DESC, total_cases DESC, new_cases DESC, total_deaths DESC, new_deaths DESC,
                 population DESC, continent DESC, iso_code DESC) = 1"""
