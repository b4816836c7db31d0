"""Fixed entities of the two ledgers the pipelines read.

Every pipeline takes these as default arguments, so a deployment on another
chain or with other accounts passes its own values instead of editing code.
"""

from __future__ import annotations

# Scales of the raw integer amounts: lamports per SVM coin, yocto per NEAR coin,
# and the raw units of the 6-decimal USDq stablecoin.
LAMPORTS_PER_COIN = 1e9
YOCTO_PER_COIN = 1e24
USDQ_UNITS = 1e6

# SVM programs with a fixed id.
BUDGET_PROGRAM = "ComputeBudget1111111111111111111111111111111"
VOTE_PROGRAM = "Vote1111111111111111111111111111111111111111"
SYSTEM_PROGRAM = "SysProg111111111111111111111111111111111111"
TOKEN_PROGRAM = "TokenProg1111111111111111111111111111111111"
ASSOCIATED_ACCOUNT_PROGRAM = "AssocTokenAcct111111111111111111111111111111"
MEMO_PROGRAM = "MemoProg11111111111111111111111111111111111"

# The six system programs left out of per-program application statistics.
SYSTEM_PROGRAMS = (
    BUDGET_PROGRAM,
    VOTE_PROGRAM,
    SYSTEM_PROGRAM,
    TOKEN_PROGRAM,
    ASSOCIATED_ACCOUNT_PROGRAM,
    MEMO_PROGRAM,
)

# The canonical bridge program of the SVM chain, and its name among the labels.
BRIDGE_LABEL = "canonical bridge"
BRIDGE_PROGRAM = "BriDGe3gswC5wcE2HfMwuhFbN2TWHSW39m2t6m8imX26"

# An application program used as the default of the per-app queries (Orbitswap).
DEFAULT_APP_PROGRAM = "ORBtGtsR36hFPKhmfTQtwMpSak7DFQG8qF7YPwL7VmhC"

# Fee charged per vote transaction, in coins.
VOTE_COST = 5e-8

# Log lines that mark a swap instruction: the prefix and the instruction names.
SWAP_LOG_PREFIX = "Program log: Instruction: "
SWAP_INSTRUCTIONS = ("Swap", "SwapV2", "TwoHopSwap", "TwoHopSwapV2")

# NEAR relay accounts that sign meta-transactions on behalf of users.
RELAYS = (
    "relay.tempo.near",
    "relayer.pocketwallet.near",
    "gasless.stride.near",
    "meta.kiosk.near",
    "relay.lumo.near",
)

# Wallet brand rules on the receiver of a relayed transaction, first match wins:
# (brand, suffixes, prefixes), all compared lower-cased.
WALLET_RULES = (
    ("TG", (".tg",), ()),
    ("Kaiching", (".kaiching",), ()),
    ("Stride", (".stride.near",), ("stride",)),
)

# Wallet family of the relay cohort and its relay.
TEMPO_SUFFIX = ".tempo.near"
TEMPO_RELAY = "relay.tempo.near"
STRIDE_RELAY = "gasless.stride.near"

# Funding accounts of the welcome programme and the programme's own accounts.
FUNDING_ACCOUNTS = tuple(f"fund-{i:02d}.stride.near" for i in range(1, 12))
INTERNAL_ACCOUNTS = ("ops.stride.near", "vault.stride.near", "team.stride.near")

# Tokens.
NATIVE_CONTRACT = "near"
NATIVE_SYMBOL = "NEAR"
WNEAR = "wnear.wrapper.near"
USDQ = "usdq.issuer.near"
USDQ_TREASURY = "treasury.usdq-issuer.near"
USDQ_MINTER = "minter.usdq-issuer.near"
STRIDE_TOKEN = "token.stride.near"
PUP_TOKEN = "pup.memecook.near"
USDT_E = "ab12cd34ef56ab12cd34ef56ab12cd34ef56ab12.factory.arcbridge.near"
USDC_E = "9f8e7d6c5b4a9f8e7d6c5b4a9f8e7d6c5b4a9f8e.factory.arcbridge.near"
STAKED_NEAR_TOKENS = ("meta-stake.near", "lqd.stake.near")
ZERO_ACCOUNT = "0" * 64

# Bridged stablecoins and the listed tokens of the transfer summaries:
# (contract, display name).
BRIDGED_STABLECOINS = (USDT_E, USDC_E)
LISTED_TOKENS = ((USDT_E, "USDT.e"), (USDC_E, "USDC.e"), (USDQ, "USDq"))

# NEAR DeFi contracts.
NEAR_DEXES = ("v2.refraction.near", "dex.veloxa.near", "amm.tideway.near")
LENDING_CONTRACT = "contract.lendhub.near"
FARM_CONTRACT = "farm.refraction.near"

# Accounts that never count as users of the first-activity cohort.
SERVICE_ACCOUNTS = ("system",) + RELAYS + NEAR_DEXES

# NFT marketplaces whose platform fee is a fixed share of the price.
PLATFORM_FEE_RATES = (("Mintlane", 0.015), ("Bazaar", 0.025))

# Bridge revaluation: the platform revalued at hourly prices, the symbols it
# covers, wrapped-to-native symbol aliases, the chains and tokens whose price
# rows are used, and the platform left out.
REPRICED_PLATFORM = "arclight"
REPRICED_SYMBOLS = ("wNEAR", "USDq", "USDT.e", "USDC.e", "STRIDE")
SYMBOL_ALIASES = (("wNEAR", "NEAR"), ("USDT.e", "USDT"), ("USDC.e", "USDC"))
PRICE_CHAINS = ("near", "ethereum", "arbitrum", "base")
PRICED_NON_NATIVE = ("USDT", "USDC")
EXCLUDED_BRIDGE_PLATFORM = "hopline"
