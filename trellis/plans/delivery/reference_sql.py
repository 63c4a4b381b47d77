"""Reference SQL (DuckDB dialect) for the delivery jobs.

Each constant states, over the raw tables registered as views under their own names,
what the job of the same (lower-case) name returns. Topping names are resolved with
joins over unnested positions here, where the jobs use in-row map lookups.
"""

from __future__ import annotations


def missing(col: str) -> str:
    """NULL for the missing spellings (NULL, '', 'null' in any case, outer spaces ignored)."""
    return f"(CASE WHEN {col} IS NULL OR lower(trim({col})) IN ('', 'null') THEN NULL ELSE {col} END)"


def ids(col: str) -> str:
    """Integer ids of a comma list: trimmed parts that are whole numbers."""
    return (
        f"list_filter(list_transform(list_filter(list_transform(string_split({col}, ','), lambda p: trim(p)), "
        f"lambda p: regexp_full_match(p, '[0-9]+')), lambda p: try_cast(p AS INTEGER)), lambda i: i IS NOT NULL)"
    )


ORDERS = f"""SELECT order_id, customer_id, pizza_id, {missing('exclusions')} AS exclusions, {missing('extras')} AS extras,
  order_time FROM customer_orders"""

_PICKUP = f"trim({missing('pickup_time')})"
RUNS = f"""SELECT order_id, runner_id,
  CASE WHEN regexp_full_match({_PICKUP}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    THEN try_cast({_PICKUP} AS TIMESTAMP) END AS pickup_time,
  try_cast(trim(regexp_replace({missing('distance')}, '\\s*km\\s*$', '', 'i')) AS DOUBLE) AS distance,
  try_cast(trim(regexp_replace({missing('duration')}, '\\s*(minutes|minute|mins|min)\\s*$', '', 'i')) AS INTEGER) AS duration,
  {missing('cancellation')} AS cancellation
FROM (SELECT DISTINCT * FROM runner_orders)"""

NUMBERED = f"""SELECT row_number() OVER (ORDER BY order_id NULLS FIRST, customer_id NULLS FIRST, pizza_id NULLS FIRST,
    exclusions NULLS FIRST, extras NULLS FIRST, order_time NULLS FIRST) AS record_id, *
FROM ({ORDERS})"""

BRIDGE = f"""SELECT r.pizza_id, u.topping_id, t.topping_name FROM
  (SELECT pizza_id, unnest({ids('toppings')}) AS topping_id FROM pizza_recipes) u
  JOIN pizza_recipes r ON r.pizza_id = u.pizza_id
  JOIN pizza_toppings t ON t.topping_id = u.topping_id"""

BASE = f"""orders AS ({ORDERS}), runs AS ({RUNS}),
delivered AS (SELECT * FROM runs WHERE cancellation IS NULL),
items AS (SELECT o.* FROM orders o JOIN delivered d ON d.order_id = o.order_id)"""


def _with(body: str) -> str:
    return f"WITH {BASE}\n{body}"


DELIVERY_CLEAN_ORDERS = ORDERS
DELIVERY_CLEAN_RUNS = RUNS
DELIVERY_ITEM_COUNT = "SELECT count(*)::BIGINT AS total_pizza_ordered FROM customer_orders"
DELIVERY_ORDER_COUNT = "SELECT count(DISTINCT order_id)::BIGINT AS unique_orders FROM customer_orders"
DELIVERY_RUNNER_SUCCESSES = _with(
    "SELECT runner_id, count(*)::BIGINT AS successful_orders FROM delivered GROUP BY runner_id"
)
DELIVERY_ITEMS_BY_TYPE = _with(
    """SELECT o.pizza_id, count(o.order_id)::BIGINT AS amount_of_delivered_pizza
FROM delivered d LEFT JOIN orders o ON o.order_id = d.order_id GROUP BY o.pizza_id"""
)
DELIVERY_CUSTOMER_MIX = """SELECT c.customer_id, r.pizza_name, count(*)::BIGINT AS amount_pizza
FROM customer_orders c JOIN pizza_recipes r ON r.pizza_id = c.pizza_id GROUP BY 1, 2"""
DELIVERY_LARGEST_ORDER = _with(
    """SELECT order_id, count(*)::BIGINT AS number_order FROM items GROUP BY order_id
ORDER BY number_order DESC, order_id ASC LIMIT 1"""
)
DELIVERY_CHANGE_STATUS = _with(
    """SELECT o.customer_id,
  CASE WHEN o.order_id IS NULL THEN NULL
       WHEN o.exclusions IS NOT NULL OR o.extras IS NOT NULL THEN 'CHANGE' ELSE 'NOT CHANGE' END AS status,
  count(o.order_id)::BIGINT AS count
FROM delivered d LEFT JOIN orders o ON o.order_id = d.order_id GROUP BY 1, 2"""
)
DELIVERY_BOTH_CHANGES = _with(
    """SELECT count(*) FILTER (WHERE exclusions IS NOT NULL AND extras IS NOT NULL)::BIGINT AS both_exclusions_extras
FROM items"""
)
DELIVERY_BY_HOUR = """SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, count(*)::BIGINT AS pizza_count
FROM customer_orders GROUP BY 1"""
DELIVERY_BY_WEEKDAY = """SELECT strftime(order_time, '%A') AS weekday, count(*)::BIGINT AS pizza_count
FROM customer_orders GROUP BY 1"""
DELIVERY_WEEKLY_SIGNUPS = """SELECT CAST(date_diff('day', date_trunc('week', date_trunc('year', registration_date)), registration_date) // 7 + 1
    AS INTEGER) AS week, count(*)::BIGINT AS runner_count FROM runners GROUP BY 1"""
DELIVERY_WEEKLY_SIGNUPS_FIXED = """SELECT CAST(floor(date_diff('day', DATE '2021-01-01', registration_date) / 7) + 1 AS INTEGER)
    AS week, count(*)::BIGINT AS runner_count FROM runners GROUP BY 1"""

_MINUTES = "date_diff('minute', date_trunc('minute', order_time), date_trunc('minute', pickup_time))"
DELIVERY_PICKUP_TIME = _with(
    f"""SELECT runner_id, avg({_MINUTES})::DOUBLE AS average_time FROM (
  SELECT DISTINCT d.runner_id, o.order_id, o.order_time, d.pickup_time FROM delivered d JOIN orders o ON o.order_id = d.order_id)
GROUP BY runner_id"""
)
DELIVERY_PREP_TIME = _with(
    f"""SELECT pizza_order, avg(t)::DOUBLE AS avg_time_per_order, avg(t)::DOUBLE / pizza_order AS avg_time_per_pizza FROM (
  SELECT o.order_id, count(*)::BIGINT AS pizza_order, {_MINUTES} AS t
  FROM delivered d JOIN orders o ON o.order_id = d.order_id GROUP BY o.order_id, o.order_time, d.pickup_time)
GROUP BY pizza_order"""
)
DELIVERY_CUSTOMER_DISTANCE = _with(
    """SELECT o.customer_id, avg(d.distance)::DOUBLE AS average_distance
FROM orders o JOIN delivered d ON d.order_id = o.order_id GROUP BY 1"""
)
DELIVERY_CUSTOMER_DISTANCE_FIXED = _with(
    """SELECT o.customer_id, avg(d.distance)::DOUBLE AS average_distance
FROM (SELECT DISTINCT customer_id, order_id FROM orders) o JOIN delivered d ON d.order_id = o.order_id GROUP BY 1"""
)
DELIVERY_DURATION_RANGE = _with(
    """SELECT max(duration)::INTEGER AS longest, min(duration)::INTEGER AS shortest,
  (max(duration) - min(duration))::INTEGER AS dif_longest_shortest FROM delivered"""
)
_SPEED = "CASE WHEN duration <> 0 THEN round(distance / duration * 60, 2) END"
DELIVERY_SPEED = _with(f"SELECT runner_id, order_id, {_SPEED} AS avg_speed FROM delivered")
DELIVERY_SUCCESS_RATE = _with(
    """SELECT runner_id, CAST((100 * count(*) FILTER (WHERE cancellation IS NULL)) // count(*) AS INTEGER) AS success_perc
FROM runs GROUP BY runner_id"""
)

DELIVERY_RECIPE_BRIDGE = BRIDGE
DELIVERY_STANDARD_INGREDIENTS = f"""SELECT pizza_id, string_agg(topping_name, ',' ORDER BY topping_id) AS standard_toppings
FROM ({BRIDGE}) GROUP BY pizza_id"""


def _frequency(col: str, name: str) -> str:
    return f"""SELECT u.topping, t.topping_name, count(*)::BIGINT AS {name}
FROM (SELECT unnest({ids(col)}) AS topping FROM ({ORDERS})) u
JOIN pizza_toppings t ON t.topping_id = u.topping WHERE u.topping <> 0 GROUP BY 1, 2"""


DELIVERY_COMMON_EXTRAS_FIXED = _frequency("extras", "extra_topping_time")
DELIVERY_COMMON_EXCLUSIONS_FIXED = _frequency("exclusions", "exclusions_topping_time")

_POSITIONS = f"""SELECT n.record_id, 'OPT' AS option, lst[r.i] AS topping_id, r.i AS pos
FROM (SELECT record_id, {ids('COL')} AS lst FROM numbered) n, range(1, len(n.lst) + 1) r(i)"""


def _positions(col: str, option: str) -> str:
    return _POSITIONS.replace("COL", col).replace("OPT", option)


OPTIONS = f"""numbered AS ({NUMBERED}),
opts AS ({_positions('extras', 'extra')} UNION ALL {_positions('exclusions', 'exclusion')})"""

DELIVERY_ITEM_OPTIONS = f"WITH {OPTIONS}\nSELECT record_id, option, topping_id FROM opts"

DELIVERY_ITEM_LABEL = f"""WITH {OPTIONS},
named AS (SELECT o.record_id, o.option, string_agg(t.topping_name, ', ' ORDER BY o.pos) AS names
  FROM opts o JOIN pizza_toppings t ON t.topping_id = o.topping_id GROUP BY 1, 2)
SELECT n.record_id, n.order_id, r.pizza_name
  || coalesce(' - Exclude ' || x.names, '') || coalesce(' - Extra ' || e.names, '') AS pizza_and_topping
FROM numbered n JOIN pizza_recipes r ON r.pizza_id = n.pizza_id
LEFT JOIN named x ON x.record_id = n.record_id AND x.option = 'exclusion'
LEFT JOIN named e ON e.record_id = n.record_id AND e.option = 'extra'"""


def _used(include_outside: bool) -> str:
    """(record_id, name, units) of every ingredient an item uses."""
    outside = ""
    if include_outside:
        outside = """UNION ALL
  SELECT DISTINCT n.record_id, t.topping_name AS name, 1 AS units, t.topping_id
  FROM numbered n JOIN opts e ON e.record_id = n.record_id AND e.option = 'extra'
  JOIN pizza_toppings t ON t.topping_id = e.topping_id
  WHERE n.pizza_id IN (SELECT pizza_id FROM pizza_recipes)
    AND e.topping_id NOT IN (SELECT b.topping_id FROM bridge b WHERE b.pizza_id = n.pizza_id)
    AND e.topping_id NOT IN (SELECT x.topping_id FROM opts x WHERE x.record_id = n.record_id AND x.option = 'exclusion')"""
    return f"""bridge AS ({BRIDGE}),
used AS (
  SELECT n.record_id, b.topping_name AS name,
    CASE WHEN EXISTS (SELECT 1 FROM opts e WHERE e.record_id = n.record_id AND e.option = 'extra'
      AND e.topping_id = b.topping_id) THEN 2 ELSE 1 END AS units, b.topping_id
  FROM numbered n JOIN bridge b ON b.pizza_id = n.pizza_id
  WHERE NOT EXISTS (SELECT 1 FROM opts x WHERE x.record_id = n.record_id AND x.option = 'exclusion'
    AND x.topping_id = b.topping_id)
  {outside})"""


def _ingredient_list(include_outside: bool) -> str:
    return f"""WITH {OPTIONS}, {_used(include_outside)},
texts AS (SELECT record_id, CASE WHEN units = 2 THEN '2x' || name ELSE name END AS txt FROM used)
SELECT n.record_id, r.pizza_name || ':' || string_agg(t.txt, ',' ORDER BY lower(t.txt), t.txt) AS ingredient_list
FROM numbered n JOIN pizza_recipes r ON r.pizza_id = n.pizza_id JOIN texts t ON t.record_id = n.record_id
GROUP BY n.record_id, r.pizza_name"""


DELIVERY_INGREDIENT_LIST = _ingredient_list(False)
DELIVERY_INGREDIENT_LIST_FIXED = _ingredient_list(True)


def _ingredient_usage(include_outside: bool) -> str:
    return f"""WITH {OPTIONS}, {_used(include_outside)},
runs AS ({RUNS})
SELECT u.name AS topping_name, sum(u.units)::BIGINT AS times_used_topping
FROM used u JOIN numbered n ON n.record_id = u.record_id
WHERE n.order_id IN (SELECT order_id FROM runs WHERE cancellation IS NULL)
GROUP BY u.name"""


DELIVERY_INGREDIENT_USAGE = _ingredient_usage(False)
DELIVERY_INGREDIENT_USAGE_FIXED = _ingredient_usage(True)

_PRICE = "CASE WHEN r.pizza_name = 'Meatlovers' THEN 12 ELSE 10 END"
DELIVERY_REVENUE = _with(
    f"SELECT sum({_PRICE})::BIGINT AS total_revenue FROM items i JOIN pizza_recipes r ON r.pizza_id = i.pizza_id"
)
DELIVERY_REVENUE_EXTRAS = _with(
    """SELECT sum(CASE i.pizza_id WHEN 1 THEN 12 WHEN 2 THEN 10 END
  + CASE WHEN i.extras IS NULL THEN 0 WHEN strlen(i.extras) = 1 THEN 1 ELSE 2 END)::BIGINT AS total_earn
FROM items i"""
)
DELIVERY_REVENUE_EXTRAS_FIXED = _with(
    f"""SELECT sum({_PRICE} + coalesce(len({ids('i.extras')}), 0))::BIGINT AS total_earn
FROM items i JOIN pizza_recipes r ON r.pizza_id = i.pizza_id"""
)
DELIVERY_PROFIT = _with(
    f"""SELECT sum(c.pizza_cost)::BIGINT AS revenue, 0.30 * sum(d.distance) AS total_cost,
  sum(c.pizza_cost) - 0.30 * sum(d.distance) AS profit
FROM delivered d JOIN (SELECT o.order_id, sum({_PRICE}) AS pizza_cost FROM orders o
  JOIN pizza_recipes r ON r.pizza_id = o.pizza_id GROUP BY o.order_id) c ON c.order_id = d.order_id"""
)

DELIVERY_STAGING_LOAD = f"""WITH {OPTIONS}, runs AS ({RUNS})
SELECT 'orders' AS table_name, (SELECT count(*) FROM numbered)::BIGINT AS rows_written
UNION ALL SELECT 'runs', (SELECT count(*) FROM runs)
UNION ALL SELECT 'extras', (SELECT count(*) FROM opts WHERE option = 'extra')
UNION ALL SELECT 'exclusions', (SELECT count(*) FROM opts WHERE option = 'exclusion')"""

DELIVERY_ADD_PRODUCT = """SELECT pizza_id, pizza_name, toppings FROM pizza_recipes
UNION ALL
SELECT CAST((SELECT coalesce(max(pizza_id), 0) + 1 FROM pizza_recipes) AS INTEGER), 'Supreme',
  (SELECT string_agg(CAST(topping_id AS VARCHAR), ',' ORDER BY topping_id) FROM pizza_toppings)
WHERE NOT EXISTS (SELECT 1 FROM pizza_recipes WHERE pizza_name = 'Supreme')"""
