"""Declared schemas of the input tables.

Small child tables from the source systems arrive nested in their parent as arrays of structs.
"""

SCHEMAS = {
    "journal_lines": """
        journal_id bigint, trans_id bigint, account_id bigint, ar_entity_id bigint,
        batch_ts timestamp_ntz, posting_date date, activity_type string, activity_sub_type string,
        cr_dr_ind string, activity_amt decimal(18,2), product_code string, issue_num int,
        logical_acnt string, acnt_type string, acnt_sub_type string, charging_type string,
        payment_method string, reason_code string, deposit_bank string, business_entity string,
        section_category string, product_type string, channel_code string
    """,
    "gl_rules": """
        rule_id bigint, logical_acnt string, acnt_type string, acnt_sub_type string,
        charging_type string, payment_method string, reason_code string, deposit_bank string,
        business_entity string, section_category string, product_type string, channel_code string,
        gl_physical_acnt string, effective_to date,
        priorities array<struct<
            effective_to: date, acnt_type: int, acnt_sub_type: int, charging_type: int,
            payment_method: int, reason_code: int, deposit_bank: int, business_entity: int,
            section_category: int, product_type: int, channel_code: int>>
    """,
    "ar_elements": """
        element_id bigint, account_id bigint, taxable_element_id bigint, record_id string,
        cr_dr_type string, cr_dr_amt decimal(18,2), product_code string, issue_num int
    """,
    "billing_accounts": """
        account_id bigint, account_sub_type string, zip_five string, community_name string,
        state_abbr string
    """,
    "invoice_files": """
        file_seq_num bigint, version_num int, file_status string, created_ts timestamp_ntz
    """,
    "invoice_lines": """
        line_id bigint, file_seq_num bigint, version_num int, invoice_id string, account_id bigint,
        entity_id bigint, related_entity_id bigint, record_id string, last_version_ind string,
        record_status string, record_type string, cr_dr_type string, udac string,
        line_amt decimal(18,2), product_code string, issue_num int, product_type string,
        adj_reason_code string, order_id string, item_id string, start_date date, end_date date,
        invoice_date date
    """,
    "product_issues": """
        product_code string, issue_num int, state_abbr string,
        versions array<struct<
            version: int, gl_revenue_date: date, issue_date: date, billing_cycle: int>>,
        tiers array<struct<tier: string, isdeleted: int>>,
        prices array<struct<udac: string, tier: string, list_price: decimal(18,2), isdeleted: int>>
    """,
    "contract_versions": """
        contract_id bigint, source string, order_id string, item_id string, serial_id bigint,
        product_code string, issue_num int, udac string, status string, status_name string,
        transaction_type string, transaction_amount decimal(18,2), contract_term int,
        is_coupon string, batch_prog_id string, autorenew_ind string, autorenew string,
        created_ts timestamp_ntz
    """,
    "obligations": """
        obligation_id bigint, order_code string, account_id bigint, source string, order_id string,
        item_id string, serial_id bigint, product_code string, issue_num int, udac string,
        product_type string, alloc_map string, status string, txn_status_code string,
        is_coupon string, amount decimal(18,2), transaction_date date, revenue_start string,
        revenue_end string, created_ts timestamp_ntz, collection_code string, ssp_use_flg int,
        exclude_n string, source_flag string, source_reason string
    """,
    "revenue_items": """
        rev_item_id bigint, code string, source string, book string, activity_type string,
        account_id bigint, account_type string, account_sub_type string, order_id string,
        item_id string, invoice_id string, dept_code string, charge_type string,
        reason_code string, udac string, product_code string, issue_num int, product_type string,
        alloc_map string, status string, term_days decimal(9,2), original_amount decimal(18,2),
        ssp_amount decimal(18,2), create_date date, trx_date date, extract_date date,
        row_deleted string,
        group_links array<struct<
            group_type: string, ext_id: string, status: string, link_deleted: string,
            group_deleted: string>>,
        forecasts array<struct<
            forecast_no: int, start_date: date, end_date: date, status: string,
            row_deleted: string>>,
        allocations array<struct<
            bundle_id: bigint, alloc_date: date, alloc_option: string, bundle_status: string,
            bundle_deleted: string, status: string, excluded: string, orig_amount: decimal(18,2),
            remaining_pct: decimal(9,4), term_days: int, fmv: decimal(18,2),
            alloc_amount: decimal(18,2), trx_amount: decimal(18,2), row_deleted: string>>
    """,
    "forecast_lines": """
        forecast_line_id bigint, rev_item_id bigint, forecast_no int, recognition_date date,
        actual_date date, status string, trx_amount decimal(18,2), je_id bigint, je_code string,
        je_period_code string, je_date date, row_deleted string
    """,
    "accounting_entries": """
        entry_id bigint, rev_item_id bigint, forecast_line_id bigint, entry_type string,
        transactional_amt decimal(18,2), functional_amt decimal(18,2), book_no int,
        row_deleted string, acct_type string, acct_str string, detail_deleted string,
        je_id bigint, je_code string, je_date date, je_create_date date, book string,
        je_deleted string, period_code string, fiscal_year int, period_month int,
        period_start date, period_end date, period_deleted string
    """,
}
