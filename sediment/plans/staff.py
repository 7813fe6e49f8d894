"""Jobs over the staff and projects tables: key checks, referential actions,
DML, joins, hierarchy, rankings and layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sediment.functions.columns import email_domain
from sediment.operators import constraints as con
from sediment.operators import dml
from sediment.operators import hierarchy as hier
from sediment.operators import layout
from sediment.operators.ordered import numbered_rows
from sediment.operators.subqueries import greater_than_all
from sediment.session import scratch_root
from sediment.sources import catalog
from sediment.sources.tables import read_table
from sediment.streaming.snapshots import SnapshotTable

STAFF_COLUMNS = ["emp_id", "dept_id", "mgr_id", "first_name", "last_name", "email_id",
                 "hire_date", "salary", "project_assigned", "project_id"]
_STAFF_COLS_SQL = ", ".join(STAFF_COLUMNS)

# The three managers at the top of the organisation.
TOP_MANAGERS = [1001, 1002, 1003]


def staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff")


def projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "projects")


def _changed_projects(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """The parents a change set touches: projects whose id is a multiple of 50."""
    return projects(spark, data_dir).where(F.col("project_id") % every == 0)


def publish_staff_and_projects(spark: SparkSession, staff_after: DataFrame,
                               projects_after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write both tables as they stand after a change and return them as stored."""
    root = scratch_root(spark, "staff-and-projects")
    stored = []
    for name, rows in (("staff", staff_after), ("projects", projects_after)):
        table = SnapshotTable(spark, f"{root}/{name}")
        table.publish(rows)
        stored.append(table.read())
    return stored[0], stored[1]


# --- key and reference checks ---------------------------------------------------

def staff_primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the composite key (emp_id, dept_id)."""
    return con.key_violations(staff(spark, data_dir), ["emp_id", "dept_id"])


STAFF_PRIMARY_KEY_CHECK_SQL = """
SELECT emp_id, dept_id, count(*) AS rows,
       CASE WHEN emp_id IS NULL OR dept_id IS NULL THEN 'null_key' ELSE 'duplicate' END AS problem
FROM staff GROUP BY emp_id, dept_id
HAVING count(*) > 1 OR emp_id IS NULL OR dept_id IS NULL
"""


def staff_email_unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses on more than one staff row (exact comparison)."""
    return con.unique_violations(staff(spark, data_dir), "email_id", "emp_id", "distinct_emp")


STAFF_EMAIL_UNIQUE_CHECK_SQL = """
SELECT email_id, count(*) AS rows, count(DISTINCT emp_id) AS distinct_emp
FROM staff WHERE email_id IS NOT NULL GROUP BY email_id HAVING count(*) > 1
"""


def staff_project_fk_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows whose project reference names no project."""
    return con.orphans(staff(spark, data_dir), projects(spark, data_dir),
                       "project_id", "project_id").select("emp_id", "dept_id", "project_id")


STAFF_PROJECT_FK_CHECK_SQL = """
SELECT emp_id, dept_id, project_id FROM staff
WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM projects)
"""


# --- referential actions ---------------------------------------------------------

def delete_projects_cascade(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """ON DELETE CASCADE, carried out on both tables: (staff after, projects after)."""
    removed = _changed_projects(spark, data_dir)
    return publish_staff_and_projects(
        spark, con.cascade_delete(staff(spark, data_dir), removed, "project_id", "project_id"),
        projects(spark, data_dir).join(removed.select("project_id"), "project_id", "left_anti"))


def project_delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff after deleting projects with cascade to their staff rows."""
    return delete_projects_cascade(spark, data_dir)[0]


PROJECT_DELETE_CASCADE_SQL = f"""
SELECT {_STAFF_COLS_SQL} FROM staff
WHERE project_id IS NULL OR project_id NOT IN (SELECT project_id FROM projects WHERE project_id % 50 = 0)
"""


def rekey_projects_cascade(spark: SparkSession, data_dir: str,
                           offset: int = 1000) -> tuple[DataFrame, DataFrame]:
    """ON UPDATE CASCADE, carried out on both tables: (staff after, projects after)."""
    changed = _changed_projects(spark, data_dir)
    mapping = changed.select(F.col("project_id").alias("old"),
                             (F.col("project_id") + offset).alias("new"))
    new_projects = con.cascade_update(projects(spark, data_dir), mapping, "project_id",
                                      "old", "new")
    return publish_staff_and_projects(
        spark, con.cascade_update(staff(spark, data_dir), mapping, "project_id", "old", "new"),
        new_projects)


def project_rekey_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff after re-keying projects, references following the new keys."""
    return rekey_projects_cascade(spark, data_dir)[0]


PROJECT_REKEY_CASCADE_SQL = f"""
SELECT {_STAFF_COLS_SQL.replace('project_id', "CASE WHEN project_id IN (SELECT project_id FROM projects WHERE project_id % 50 = 0) THEN project_id + 1000 ELSE project_id END AS project_id")}
FROM staff
"""


def project_delete_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff after deleting projects, references to them set to NULL."""
    return con.set_null(staff(spark, data_dir), _changed_projects(spark, data_dir),
                        "project_id", "project_id")


PROJECT_DELETE_SET_NULL_SQL = f"""
SELECT {_STAFF_COLS_SQL.replace('project_id', "CASE WHEN project_id IN (SELECT project_id FROM projects WHERE project_id % 50 = 0) THEN NULL ELSE project_id END AS project_id")}
FROM staff
"""


def project_delete_set_default(spark: SparkSession, data_dir: str,
                               default: int = 1) -> DataFrame:
    """Staff after deleting projects, references set to the default project,
    then rechecked against the remaining projects (``fk_ok``)."""
    removed = _changed_projects(spark, data_dir)
    remaining = projects(spark, data_dir).join(removed.select("project_id"), "project_id",
                                               "left_anti")
    moved = con.set_default(staff(spark, data_dir), removed, "project_id", "project_id",
                            default)
    return con.reference_ok(moved, remaining, "project_id", "project_id")


PROJECT_DELETE_SET_DEFAULT_SQL = f"""
WITH moved AS (
  SELECT {_STAFF_COLS_SQL.replace('project_id', "CASE WHEN project_id IN (SELECT project_id FROM projects WHERE project_id % 50 = 0) THEN 1 ELSE project_id END AS project_id")}
  FROM staff)
SELECT *, project_id IS NULL OR project_id IN (SELECT project_id FROM projects WHERE project_id % 50 <> 0) AS fk_ok
FROM moved
"""


def restrict_project_delete(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """RESTRICT: (blocking staff rows, projects after).  Projects stay
    unchanged whenever any row blocks the delete."""
    removed = _changed_projects(spark, data_dir)
    blocking = con.restrict(staff(spark, data_dir), removed, "project_id", "project_id") \
        .select("emp_id", "dept_id", "project_id")
    before = projects(spark, data_dir)
    if blocking.isEmpty():
        return blocking, before.join(removed.select("project_id"), "project_id", "left_anti")
    return blocking, before


def project_change_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows that block deleting the changed projects."""
    return restrict_project_delete(spark, data_dir)[0]


PROJECT_CHANGE_RESTRICT_SQL = """
SELECT emp_id, dept_id, project_id FROM staff
WHERE project_id IN (SELECT project_id FROM projects WHERE project_id % 50 = 0)
"""


def apply_project_changes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The NO ACTION change set: delete the changed projects and move their
    staff to project_id - 1.  Returns (staff after, projects after,
    violations found by the check deferred to the end of the set)."""
    removed = _changed_projects(spark, data_dir)
    moved = (staff(spark, data_dir)
             .join(removed.select("project_id").withColumn("_hit", F.lit(True)), "project_id",
                   "left")
             .withColumn("project_id", F.when(F.col("_hit"), F.col("project_id") - 1)
                         .otherwise(F.col("project_id")).cast("int"))
             .select(*STAFF_COLUMNS))
    remaining = projects(spark, data_dir).join(removed.select("project_id"), "project_id",
                                               "left_anti")
    violations = con.orphans(moved, remaining, "project_id", "project_id") \
        .select("emp_id", "dept_id", "project_id")
    return moved, remaining, violations


def project_changes_no_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """NO ACTION: references are checked only after the whole change set.
    Both tables are written if no violation remains; otherwise nothing is
    written and the violations say why."""
    staff_after, projects_after, violations = apply_project_changes(spark, data_dir)
    if violations.isEmpty():
        publish_staff_and_projects(spark, staff_after, projects_after)
    return violations


PROJECT_CHANGES_NO_ACTION_SQL = """
WITH moved AS (
  SELECT emp_id, dept_id,
         CASE WHEN project_id IN (SELECT project_id FROM projects WHERE project_id % 50 = 0)
              THEN project_id - 1 ELSE project_id END AS project_id
  FROM staff)
SELECT emp_id, dept_id, project_id FROM moved
WHERE project_id IS NOT NULL
  AND project_id NOT IN (SELECT project_id FROM projects WHERE project_id % 50 <> 0)
"""


# --- DML --------------------------------------------------------------------

# New hires appended by column name; columns not named stay NULL.
NEW_HIRES = [
    {"emp_id": 990000000001, "dept_id": 11, "mgr_id": 1001, "first_name": "Ada",
     "last_name": "Quill", "hire_date": "2025-07-01"},
    {"emp_id": 990000000002, "dept_id": 12, "mgr_id": 1002, "first_name": "Bo",
     "last_name": "Renn", "hire_date": "2025-07-01"},
]


def insert_new_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff with literal new-hire rows appended by column name."""
    return dml.insert_rows(staff(spark, data_dir), NEW_HIRES)


INSERT_NEW_HIRES_SQL = f"""
SELECT {_STAFF_COLS_SQL} FROM staff
UNION ALL
SELECT 990000000001, 11, 1001, 'Ada', 'Quill', NULL, DATE '2025-07-01', NULL, NULL, NULL
UNION ALL
SELECT 990000000002, 12, 1002, 'Bo', 'Renn', NULL, DATE '2025-07-01', NULL, NULL, NULL
"""


def update_salary_where(spark: SparkSession, data_dir: str, dept_id: int = 20,
                        hired_before: str = "2010-01-01", factor: str = "1.05") -> DataFrame:
    """Raise salaries where the predicate holds; a false or NULL predicate
    leaves the row unchanged.  ``raised`` tells which rows changed."""
    pred = (F.col("dept_id") == dept_id) & (F.col("hire_date") < F.lit(hired_before).cast("date"))
    raised = dml.update_where(staff(spark, data_dir), pred, {
        "salary": F.round(F.col("salary") * F.lit(factor).cast("decimal(3,2)"), 2)},
        flag="raised")
    return raised


UPDATE_SALARY_WHERE_SQL = f"""
SELECT {_STAFF_COLS_SQL.replace('salary', "CASE WHEN dept_id = 20 AND hire_date < DATE '2010-01-01' THEN CAST(round(salary * CAST(1.05 AS DECIMAL(3,2)), 2) AS DECIMAL(10,2)) ELSE salary END AS salary")},
       coalesce(dept_id = 20 AND hire_date < DATE '2010-01-01', false) AS raised
FROM staff
"""

# Domain rewrite applied by update_email_domain_case: old domain, new domain.
DOMAIN_MAPPING = {"mail.example": "mail.example.net", "post.example": "post.example.net"}


def update_email_domain_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite e-mail domains by a per-value mapping (exact match on the text
    after the last '@'); other rows are untouched."""
    return dml.rewrite_email_domains(staff(spark, data_dir), "email_id", DOMAIN_MAPPING)


UPDATE_EMAIL_DOMAIN_CASE_SQL = f"""
SELECT {_STAFF_COLS_SQL.replace('email_id', '''CASE WHEN email_id LIKE '%@%' AND split_part(email_id, '@', -1) = 'mail.example' THEN left(email_id, length(email_id) - length('mail.example')) || 'mail.example.net'
             WHEN email_id LIKE '%@%' AND split_part(email_id, '@', -1) = 'post.example' THEN left(email_id, length(email_id) - length('post.example')) || 'post.example.net'
             ELSE email_id END AS email_id''')}
FROM staff
"""


def delete_staff_where(spark: SparkSession, data_dir: str, below: str = "40000.00") -> DataFrame:
    """Staff without the rows where ``salary < below`` is true (NULL stays)."""
    return dml.delete_where(staff(spark, data_dir),
                            F.col("salary") < F.lit(below).cast("decimal(10,2)"))


DELETE_STAFF_WHERE_SQL = f"""
SELECT {_STAFF_COLS_SQL} FROM staff WHERE NOT coalesce(salary < 40000.00, false)
"""


def email_domain_generated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff with the stored, derived ``email_domain`` column."""
    return dml.with_generated(staff(spark, data_dir), {"email_domain": email_domain("email_id")})


EMAIL_DOMAIN_GENERATED_SQL = f"""
SELECT {_STAFF_COLS_SQL},
       CASE WHEN email_id IS NULL THEN NULL
            WHEN strpos(email_id, '@') = 0 THEN email_id
            ELSE split_part(email_id, '@', -1) END AS email_domain
FROM staff
"""


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows and distinct employees per e-mail domain, case-insensitive."""
    rows = staff(spark, data_dir).where(F.col("email_id").contains("@"))
    return (rows.groupBy(F.lower(email_domain("email_id")).alias("domain"))
                .agg(F.count(F.lit(1)).alias("employees"),
                     F.countDistinct("emp_id").alias("distinct_emp")))


EMAIL_DOMAIN_COUNTS_SQL = """
SELECT lower(split_part(email_id, '@', -1)) AS domain, count(*) AS employees,
       count(DISTINCT emp_id) AS distinct_emp
FROM staff WHERE strpos(email_id, '@') > 0 GROUP BY 1
"""


# --- views, filters and aggregates ---------------------------------------------

def staff_project_view(spark: SparkSession, data_dir: str,
                       view: str = "staff_project_view") -> DataFrame:
    """Register a view of every staff row with its project's name in the
    catalog and read it.  The view is defined over the table files, so it
    reflects later writes."""
    staff_path = f"{data_dir.rstrip('/')}/staff.parquet"
    projects_path = f"{data_dir.rstrip('/')}/projects.parquet"
    catalog.create_view(spark, view, f"""
        SELECT s.emp_id, s.dept_id, s.first_name, s.last_name, s.project_id, p.project_name
        FROM parquet.`{staff_path}` s
        LEFT JOIN parquet.`{projects_path}` p ON s.project_id = p.project_id""")
    return spark.table(view)


STAFF_PROJECT_VIEW_SQL = """
SELECT s.emp_id, s.dept_id, s.first_name, s.last_name, s.project_id, p.project_name
FROM staff s LEFT JOIN projects p ON s.project_id = p.project_id
"""


def hired_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires per calendar year: rows and distinct employees."""
    return (staff(spark, data_dir).groupBy(F.year("hire_date").cast("bigint").alias("hire_year"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("emp_id").alias("employees")))


HIRED_PER_YEAR_SQL = """
SELECT CAST(year(hire_date) AS BIGINT) AS hire_year, count(*) AS rows,
       count(DISTINCT emp_id) AS employees
FROM staff GROUP BY 1
"""


def unassigned_staff_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-paid staff of departments 10 to 12 with no project."""
    return (staff(spark, data_dir)
            .where(F.col("project_id").isNull() & F.col("dept_id").isin(10, 11, 12)
                   & (F.col("salary") > F.lit("100000.00").cast("decimal(10,2)")))
            .select("emp_id", "dept_id", "salary", "project_assigned"))


UNASSIGNED_STAFF_FILTER_SQL = """
SELECT emp_id, dept_id, salary, project_assigned FROM staff
WHERE project_id IS NULL AND dept_id IN (10, 11, 12) AND salary > 100000.00
"""


def dept_headcount_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staff row with the number of rows in its department:
    ``COUNT(*) OVER (PARTITION BY dept_id)`` computed as a partial aggregate
    joined back, so a very large department is not one window task."""
    rows = staff(spark, data_dir).select("emp_id", "dept_id")
    counts = rows.groupBy("dept_id").agg(F.count(F.lit(1)).alias("dept_rows"))
    return rows.join(counts, "dept_id").select("emp_id", "dept_id", "dept_rows")


DEPT_HEADCOUNT_WINDOW_SQL = """
SELECT emp_id, dept_id, count(*) OVER (PARTITION BY dept_id) AS dept_rows FROM staff
"""


def salary_above_all_in_dept(spark: SparkSession, data_dir: str, dept_id: int = 20) -> DataFrame:
    """``salary > ALL (salaries of one department)`` for every staff row."""
    rows = staff(spark, data_dir)
    members = rows.where(F.col("dept_id") == dept_id).select("salary")
    return rows.select("emp_id", "dept_id", "salary",
                       greater_than_all(F.col("salary"), members, "salary").alias("verdict"))


SALARY_ABOVE_ALL_IN_DEPT_SQL = """
WITH s AS (SELECT count(*) AS n, count(salary) AS nn, max(salary) AS mx FROM staff WHERE dept_id = 20)
SELECT emp_id, dept_id, salary,
       CASE WHEN s.n = 0 THEN true
            WHEN salary <= s.mx THEN false
            WHEN salary IS NULL OR s.nn < s.n THEN NULL
            ELSE true END AS verdict
FROM staff, s
"""


# --- joins ---------------------------------------------------------------------

def staff_projects_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows paired with their existing project."""
    return (staff(spark, data_dir).join(projects(spark, data_dir), "project_id", "inner")
            .select("emp_id", "dept_id", "project_id", "project_name"))


STAFF_PROJECTS_INNER_SQL = """
SELECT s.emp_id, s.dept_id, s.project_id, p.project_name
FROM staff s JOIN projects p ON s.project_id = p.project_id
"""


def projects_staff_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every project with each of its staff rows; projects without staff once."""
    return (projects(spark, data_dir)
            .join(staff(spark, data_dir).select("project_id", "emp_id", "dept_id"),
                  "project_id", "left")
            .select("project_id", "project_name", "emp_id", "dept_id"))


PROJECTS_STAFF_LEFT_SQL = """
SELECT p.project_id, p.project_name, s.emp_id, s.dept_id
FROM projects p LEFT JOIN staff s ON s.project_id = p.project_id
"""


def staff_projects_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of staff and projects; duplicates are kept."""
    s = staff(spark, data_dir).select("emp_id", "dept_id",
                                      F.col("project_id").alias("staff_project_id"))
    p = projects(spark, data_dir)
    return (s.join(p, s["staff_project_id"] == p["project_id"], "full")
             .select("emp_id", "dept_id", "staff_project_id", "project_id", "project_name"))


STAFF_PROJECTS_FULL_SQL = """
SELECT s.emp_id, s.dept_id, s.project_id AS staff_project_id, p.project_id, p.project_name
FROM staff s FULL OUTER JOIN projects p ON s.project_id = p.project_id
"""


def projects_without_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects that no staff row references."""
    referenced = staff(spark, data_dir).where(F.col("project_id").isNotNull()).select("project_id")
    return projects(spark, data_dir).join(referenced, "project_id", "left_anti")


PROJECTS_WITHOUT_STAFF_SQL = """
SELECT project_id, project_name FROM projects p
WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE s.project_id = p.project_id)
"""


# --- hierarchy -------------------------------------------------------------------

def _org_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return hier.single_parent(staff(spark, data_dir), "emp_id", "mgr_id")


def org_hierarchy_levels(spark: SparkSession, data_dir: str, root: int = 1001) -> DataFrame:
    """A top manager and everyone below, with depth (the manager is 0)."""
    nodes = _org_nodes(spark, data_dir)
    seeds = nodes.where(F.col("emp_id") == root).select("emp_id")
    return hier.descend(nodes, seeds, "emp_id", "mgr_id").select(
        "emp_id", F.col("level").cast("int"), "mgr_id")


ORG_HIERARCHY_LEVELS_SQL = """
WITH RECURSIVE nodes AS (SELECT emp_id, min(mgr_id) AS mgr_id FROM staff GROUP BY emp_id),
tree AS (
  SELECT emp_id, 0 AS level, mgr_id FROM nodes WHERE emp_id = 1001
  UNION
  SELECT n.emp_id, t.level + 1, n.mgr_id FROM nodes n JOIN tree t ON n.mgr_id = t.emp_id
  WHERE n.emp_id <> 1001)
SELECT emp_id, CAST(min(level) AS INTEGER) AS level, any_value(mgr_id) AS mgr_id
FROM tree GROUP BY emp_id
"""


def org_subtree_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct and total reports of everyone under the top managers."""
    nodes = _org_nodes(spark, data_dir)
    seeds = nodes.where(F.col("emp_id").isin(TOP_MANAGERS)).select("emp_id")
    return hier.subtree_sizes(hier.descend(nodes, seeds, "emp_id", "mgr_id"), "emp_id", "mgr_id")


def hierarchy_broken_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose management chain never reaches a top manager."""
    return hier.broken_chains(_org_nodes(spark, data_dir), "emp_id", "mgr_id", TOP_MANAGERS)


# --- ordering ----------------------------------------------------------------------

def top_salaries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best-paid staff rows with positions (top-k without a full sort)."""
    order = [F.col("salary").desc_nulls_last(), F.col("emp_id").asc(), F.col("dept_id").asc()]
    top = staff(spark, data_dir).select("emp_id", "dept_id", "salary").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "emp_id", "dept_id", "salary")


TOP_SALARIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY salary DESC NULLS LAST, emp_id, dept_id) AS INTEGER) AS position,
       emp_id, dept_id, salary
FROM staff ORDER BY salary DESC NULLS LAST, emp_id, dept_id LIMIT 10
"""


def staff_page_offset(spark: SparkSession, data_dir: str, skip: int = 3,
                      size: int = 10) -> DataFrame:
    """One page of staff in key order: skip rows, return the next page."""
    order = [F.col("emp_id").asc(), F.col("dept_id").asc(), F.col("last_name").asc()]
    page = (staff(spark, data_dir).select("emp_id", "dept_id", "last_name")
            .orderBy(*order).offset(skip).limit(size))
    return page.select((F.row_number().over(Window.orderBy(*order)) + skip)
                       .cast("int").alias("position"), "emp_id", "dept_id", "last_name")


STAFF_PAGE_OFFSET_SQL = """
SELECT CAST(row_number() OVER (ORDER BY emp_id, dept_id, last_name) + 3 AS INTEGER) AS position,
       emp_id, dept_id, last_name
FROM (SELECT emp_id, dept_id, last_name FROM staff ORDER BY emp_id, dept_id, last_name
      LIMIT 10 OFFSET 3) p
"""


def second_highest_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second row by salary and the second distinct salary value."""
    paid = staff(spark, data_dir).where(F.col("salary").isNotNull())
    second_row = (paid.orderBy(F.col("salary").desc(), "emp_id", "dept_id")
                      .offset(1).limit(1))
    second_value = (paid.select("salary").distinct().orderBy(F.col("salary").desc())
                        .offset(1).limit(1))
    return spark.range(1).select(
        second_row.select("salary").scalar().alias("row_salary"),
        second_row.select("emp_id").scalar().alias("row_emp_id"),
        second_value.select("salary").scalar().alias("distinct_salary"))


SECOND_HIGHEST_SALARY_SQL = """
SELECT (SELECT salary FROM staff WHERE salary IS NOT NULL
        ORDER BY salary DESC, emp_id, dept_id LIMIT 1 OFFSET 1) AS row_salary,
       (SELECT emp_id FROM staff WHERE salary IS NOT NULL
        ORDER BY salary DESC, emp_id, dept_id LIMIT 1 OFFSET 1) AS row_emp_id,
       (SELECT DISTINCT salary FROM staff WHERE salary IS NOT NULL
        ORDER BY salary DESC LIMIT 1 OFFSET 1) AS distinct_salary
"""


def staff_sorted_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """All staff sorted by name and key with each row's global position."""
    rows = staff(spark, data_dir).select("last_name", "first_name", "emp_id", "dept_id")
    order = [("last_name", "asc_nulls_first"), ("first_name", "asc_nulls_first"),
             ("emp_id", "asc"), ("dept_id", "asc")]
    return numbered_rows(rows, order, "position").select(
        "position", "emp_id", "dept_id", "last_name", "first_name")


STAFF_SORTED_GLOBAL_SQL = """
SELECT row_number() OVER (ORDER BY last_name ASC NULLS FIRST, first_name ASC NULLS FIRST,
                                   emp_id, dept_id) AS position,
       emp_id, dept_id, last_name, first_name
FROM staff
"""


# --- layouts ----------------------------------------------------------------------

def staff_key_partition(spark: SparkSession, data_dir: str, parts: int = 8) -> DataFrame:
    """Write staff partitioned by a Murmur3 hash of emp_id into ``parts``
    folders and report each row's partition as written."""
    path = scratch_root(spark, "staff-by-key")
    labelled = staff(spark, data_dir).withColumn("partition", layout.hash_label("emp_id", parts))
    layout.write_partitioned(labelled, path, "partition")
    return (spark.read.schema(labelled.schema).parquet(path)
            .select("emp_id", "dept_id", F.col("partition").cast("int")))


def staff_cluster_for_lookup(spark: SparkSession, data_dir: str, dept_id: int = 20,
                             emp_from: int = 10001, emp_to: int = 20000) -> DataFrame:
    """Rewrite staff clustered on (dept_id, emp_id) with an index of each
    file's key range, then look up one department and an employee range in
    the files that can hold it."""
    root, key = scratch_root(spark, "staff-clustered"), ["dept_id", "emp_id"]
    rows = staff(spark, data_dir)
    layout.write_clustered(rows, f"{root}/rows", key)
    reader = spark.read.schema(rows.schema)
    layout.key_ranges(reader.parquet(f"{root}/rows"), key).write.parquet(f"{root}/ranges")

    def bound(emp_id: int) -> Column:
        return F.struct(F.lit(dept_id).alias("dept_id"),
                        F.lit(emp_id).cast("bigint").alias("emp_id"))

    files = layout.files_between(spark.read.parquet(f"{root}/ranges"), bound(emp_from), bound(emp_to))
    found = reader.parquet(*files) if files else rows.limit(0)
    return (found.where((F.col("dept_id") == dept_id) & F.col("emp_id").between(emp_from, emp_to))
            .select(*STAFF_COLUMNS))


STAFF_CLUSTER_FOR_LOOKUP_SQL = f"""
SELECT {_STAFF_COLS_SQL} FROM staff WHERE dept_id = 20 AND emp_id BETWEEN 10001 AND 20000
"""


# --- column defaults --------------------------------------------------------------

def project_name_default(spark: SparkSession, data_dir: str,
                         default: str = "Untitled") -> DataFrame:
    """Insert projects once without naming project_name (the default declared in
    the catalog applies) and once with an explicit NULL name (NULL stays)."""
    base = projects(spark, data_dir).select("project_id", "project_name")
    name, location = "projects_with_default", scratch_root(spark, "projects")
    base.write.parquet(location)
    catalog.create_table(spark, name, base.schema, location, replace=True, defaults={"project_name": default})
    unnamed = ", ".join(f"({i})" for i in range(301, 306))
    spark.sql(f"INSERT INTO {name} (project_id) VALUES {unnamed}")
    nulls = ", ".join(f"({i}, NULL)" for i in range(306, 311))
    spark.sql(f"INSERT INTO {name} (project_id, project_name) VALUES {nulls}")
    return spark.read.schema(base.schema).parquet(location)


PROJECT_NAME_DEFAULT_SQL = """
SELECT project_id, project_name FROM projects
UNION ALL SELECT i, 'Untitled' FROM range(301, 306) t(i)
UNION ALL SELECT i, NULL FROM range(306, 311) t(i)
"""


# Subtree sizes in SQL: the tree reachable from the top managers, then the
# (ancestor, descendant) pairs inside it.
ORG_SUBTREE_SIZE_SQL = """
WITH RECURSIVE nodes AS (SELECT emp_id, min(mgr_id) AS mgr_id FROM staff GROUP BY emp_id),
tree AS (
  SELECT emp_id FROM nodes WHERE emp_id IN (1001, 1002, 1003)
  UNION
  SELECT n.emp_id FROM nodes n JOIN tree t ON n.mgr_id = t.emp_id
  WHERE n.emp_id NOT IN (1001, 1002, 1003)),
edges AS (
  SELECT n.mgr_id AS anc, n.emp_id AS des FROM nodes n JOIN tree t ON n.emp_id = t.emp_id
  WHERE n.emp_id NOT IN (1001, 1002, 1003) AND n.mgr_id IS NOT NULL),
pairs AS (
  SELECT anc, des FROM edges
  UNION
  SELECT p.anc, e.des FROM pairs p JOIN edges e ON e.anc = p.des)
SELECT t.emp_id,
       (SELECT count(*) FROM edges e WHERE e.anc = t.emp_id) AS direct_reports,
       (SELECT count(DISTINCT des) FROM pairs p WHERE p.anc = t.emp_id) AS all_reports
FROM tree t
"""

# Broken chains in SQL: walk up from every node no top manager reaches, at
# most as many steps as there are nodes; the walk meets a missing manager, a
# node without manager, or else goes round a cycle.
HIERARCHY_BROKEN_CHAINS_SQL = """
WITH RECURSIVE nodes AS (SELECT emp_id, min(mgr_id) AS mgr_id FROM staff GROUP BY emp_id),
tree AS (
  SELECT emp_id FROM nodes WHERE emp_id IN (1001, 1002, 1003)
  UNION
  SELECT n.emp_id FROM nodes n JOIN tree t ON n.mgr_id = t.emp_id
  WHERE n.emp_id NOT IN (1001, 1002, 1003)),
up AS (
  SELECT emp_id AS start, emp_id AS cur, 0 AS steps FROM nodes
  WHERE emp_id NOT IN (SELECT emp_id FROM tree)
  UNION ALL
  SELECT u.start, n.mgr_id, u.steps + 1 FROM up u JOIN nodes n ON n.emp_id = u.cur
  WHERE n.mgr_id IN (SELECT emp_id FROM nodes) AND u.steps < (SELECT count(*) FROM nodes))
SELECT start AS emp_id,
       CASE WHEN bool_or(n.mgr_id IS NOT NULL AND n.mgr_id NOT IN (SELECT emp_id FROM nodes)) THEN 'missing'
            WHEN bool_or(n.mgr_id IS NULL) THEN 'no_manager'
            ELSE 'cycle' END AS problem
FROM up u JOIN nodes n ON n.emp_id = u.cur
GROUP BY start
"""
