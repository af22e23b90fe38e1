"""Code values from the ordering and billing system that the business rules depend on."""

# Product statuses that exclude a product from the active base.
CLOSED_PRODUCT_STATUSES = (10600, 10601, 10604, 10605)

# Product status priority (1 is highest), used to deduplicate plans.
PLAN_STATUS_PRIORITY = {10606: 1, 10603: 2, 10607: 3, 10602: 4}

# SIM card offer ids.
SIM_OFFERS = (9, 1381)

# Account type of billing accounts, and the subtype group that identifies the billed service.
BILLING_ACCOUNT = 224
ACCOUNT_SUBTYPES = "CUST_ACCT_SUB_TP"
BROADBAND = "BROADBAND"

# Interaction specifications that count as sales.
SALE_INTERACTIONS = (2, 5150, 5230)

# Default delivery status for items that have none yet.
INITIAL_DELIVERY_STATUS = "Order Creation"

# Charge types included in the activation price, and the recurring charge type.
ACTIVATION_CHARGES = (1, 2)
RECURRING_CHARGE = 2

# Status of a churned customer.
CLOSED_CUSTOMER = 104

# Address type and owner type of a product's installation address.
INSTALLATION_ADDRESS = 1
PRODUCT_ADDRESS = 20

# Order attribute ids.
REFERRAL_CODE = 420
NUMBER_IS_PORTED = 526
BROADBAND_PROVIDER = 10016

# Order item attribute ids, keyed by target column.
CARRIER_ATTRIBUTES = {
    "mnp_provider": 527,
    "mobile_provider": 591,
    "mnp_new_provider": 63,
}

# Status of an accepted invitation.
INVITATION_ACCEPTED = 10751

# Inclusive range of login statuses that indicate a bad email address.
BAD_EMAIL_STATUSES = (174, 178)

# Notification topic ids, keyed by customer flag column.
NOTIFICATION_TOPICS = {
    "is_marketing": 10000,
    "is_referral_t": 30000,
    "is_cc_expire": 70000,
    "is_usage_75": 110000,
    "is_usage_90": 110001,
    "is_usage_100": 110002,
    "is_transaction_confirmation": 50000,
    "is_roaming_zone_change": 90000,
    "is_fair_data": 40000,
}
