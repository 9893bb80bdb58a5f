"""DuckDB statements that state what the employee reports return."""

EMPLOYEES_DB_READ_SQL = "SELECT emp_no, birth_date, first_name, last_name, gender, hire_date FROM employees"

EMPLOYEES_HIRES_BY_YEAR_SQL = "SELECT CAST(year(hire_date) AS INTEGER) AS hire_year, gender, count(*) AS n FROM employees GROUP BY 1, 2"
