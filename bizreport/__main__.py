"""Run one report or job from the command line.

    python -m bizreport JOB FOLDER [--out PATH] [--show N]

FOLDER holds the raw Parquet tables (``factura.parquet`` ...).  The result
is printed (first N rows) or, with ``--out``, written as Parquet to a new
folder PATH.  ``python -m bizreport --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from bizreport.plans import advisory, billing, cards, consulting, library, payroll, sales_stream

JOBS = {
    "invoice_analysis": billing.invoice_analysis_job,
    "credit_status": billing.credit_status_job,
    "stock_alerts": billing.stock_alerts_job,
    "largest_invoice_per_customer": billing.largest_invoice_per_customer_job,
    "invoice_numbering": billing.invoice_numbering_job,
    "load_billing_tables": billing.load_billing_tables,
    "invoice_date_clustering": billing.invoice_date_clustering,
    "invoice_year_reload": billing.invoice_year_reload_job,
    "billing_report_set": billing.billing_report_set,
    "customer_key_load": billing.customer_key_load,
    "invoice_quarantine": billing.invoice_quarantine,
    "customer_billing_statement": billing.customer_billing_statement_job,
    "monthly_sales": sales_stream.monthly_sales_job,
    "dual_sector_fees": consulting.dual_sector_fees_job,
    "monthly_fees": consulting.monthly_fees_report,
    "salary_audit": consulting.salary_audit_job,
    "salary_raise": consulting.salary_raise_job,
    "salary_raise_audit": consulting.salary_raise_audit,
    "salary_raise_rerun": consulting.salary_raise_rerun,
    "company_engagement_counts": consulting.company_engagement_counts_job,
    "professional_lookup_or_count": consulting.professional_lookup_or_count_job,
    "engagement_length_bands": consulting.engagement_length_bands_job,
    "engagement_date_clustering": consulting.engagement_date_clustering,
    "surname_lookup_key": consulting.surname_lookup_key,
    "load_consulting_tables": consulting.load_consulting_tables,
    "fee_history_append": consulting.fee_history_append,
    "adviser_conflicts": consulting.adviser_conflicts_job,
    "consulting_publish": consulting.consulting_publish,
    "book_stock": library.book_stock_report,
    "high_use_books": library.high_use_books_job,
    "peak_book_loans": library.peak_book_loans_job,
    "book_recommendations": library.book_recommendations_job,
    "loan_fine_bands": library.loan_fine_bands_job,
    "late_fines": library.late_fines_job,
    "payable_fines": library.payable_fines_job,
    "library_publish": library.library_publish,
    "loan_date_clustering": library.loan_date_clustering,
    "loan_table_profile": library.loan_table_profile,
    "library_aliases": library.library_aliases,
    "load_library_tables": library.load_library_tables,
    "worker_roster": payroll.worker_roster_job,
    "cashier_sales": payroll.cashier_sales_job,
    "worker_benefits": payroll.worker_benefits_job,
    "bonus_load": payroll.bonus_load,
    "education_raises": payroll.education_raises_readback_job,
    "payroll_publish": payroll.payroll_publish,
    "recent_enrolments": cards.recent_enrolments_job,
    "company_tiers": advisory.company_tiers_view,
    "pay_statement": advisory.pay_statement_table,
    "advisory_publish": advisory.advisory_publish,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m bizreport", description="Run one report or job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder of raw Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")

    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.appName(f"bizreport {args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        rows = result.take(args.show + 1)
        spark.createDataFrame(rows[: args.show], result.schema).show(args.show, truncate=False)
        if len(rows) > args.show:
            print(f"There are more rows than these {args.show}: --show N prints more, --out PATH writes all.")
    return 0


if __name__ == "__main__":
    sys.exit(main())
