"""Small synthetic tables made up mostly of edge cases.

Values are drawn from short lists and timestamps from coarse intervals, so ties are common and many
rows fall exactly on a boundary: a tier, a polling interval, the end of a day, a ten-minute delay.
Keys are skewed: one channel and one video account for a third of the rows. The corrupt payloads
are also synthetic.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

from tests.rows import NOW, at, channel, message, make_response, make_snapshot, video
from viewtrail import tables
from viewtrail.sources.seed_csv import HEADER

CHANNEL_IDS = [f"c{n}" for n in range(22)] + ["C1", " c2 ", "ç", "😀", "Ａ"]
VIDEO_IDS = [f"v{n}" for n in range(88)] + ["V1", "ü"]
RUNS = [at(minutes=minutes) for minutes in (0, 5, 15, 60, 65, 1440)]

SIZES = [
    -1,
    0,
    3,
    200,
    201,
    999,
    1000,
    1250,
    9999,
    10_000,
    100_000,
    999_949,
    999_950,
    10**6,
    10**15,
]
TITLES = [
    "",
    " ",
    "é" * 255,
    "é" * 256,
    "😀" * 200,
    'a "b", c',
    "One two",
    "ONE, two: three",
]
WORDS = "one two three four five six seven සිංහල தமிழ் año 7".split()
TAGS = [None, "", "Common", " common\u00a0", "COMMON", *(f"tag {n}" for n in range(40))]
DURATIONS = [
    None,
    "",
    "P0D",
    "PT60S",
    "PT1M1S",
    "PT20M",
    "PT20M1S",
    "P1DT2H",
    "pt5s",
    "PT1.5S",
    "P",
]
COUNTERS = [
    "0",
    "7",
    "12",
    "1000",
    "5000000000",
    "-3",
    "",
    "n/a",
    "1.0",
    "9" * 20,
    None,
]
TIME_TEXTS = [
    "2024-01-30T23:30:00Z",
    "2024-01-31T03:30:00.25+05:30",
    "2024-01-30T10:00:00",
    "",
    None,
]
BROKEN_BODIES = [
    None,
    "{}",
    '{"items": 3}',
    '{"items": [{"id": "v1"}',
    "<html>",
    "[]",
    "{} {}",
]


def generate_edge_case_tables(seed: int = 0) -> dict[tables.Table, list[dict]]:
    generator = _RowGenerator(seed)
    channels = [generator.channel(channel_id) for channel_id in CHANNEL_IDS]
    videos = [generator.video(video_id) for video_id in VIDEO_IDS]
    snapshots = generator.snapshots([*videos[:-5], generator.video("unknown")])
    videos_to_archive = [
        row | {"current_interval_hours": 1, "channel_id": generator.channel_id()}
        for row in videos
    ]
    return {
        tables.CHANNELS: channels,
        tables.VIDEOS: videos,
        tables.SNAPSHOTS: snapshots,
        tables.TRENDS: [generator.capture(row_id) for row_id in range(300)],
        tables.CHANNELS_ARCHIVE: generator.archived(
            [generator.channel(generator.channel_id()) for _ in range(70)]
        ),
        tables.VIDEOS_ARCHIVE: generator.archived(
            videos_to_archive
            + [r | {"video_id": "unknown"} for r in videos_to_archive[:6]]
        ),
        tables.SNAPSHOTS_ARCHIVE: generator.archived(
            generator.snapshots(videos[:9] + [video("lost")])
        ),
        tables.RESPONSES: generator.responses(),
        tables.MESSAGES: [generator.message(message_id) for message_id in range(400)],
        tables.CSV_LINES: [generator.csv_line(line_id) for line_id in range(120)],
        tables.WATCH_LISTS: [generator.watch_list(list_id) for list_id in range(12)],
        tables.PLANNED_UPLOADS: [generator.planned_upload(f"p{n}") for n in range(30)],
        tables.THUMBNAIL_IMAGES: [],
    }


class _RowGenerator(random.Random):
    def one_of(self, *choices: object) -> object:
        return self.choice(choices)

    def partly(self, **fields: object) -> dict:
        return {name: value for name, value in fields.items() if self.random() < 0.9}

    def channel_id(self) -> str:
        return self.one_of(
            "c0", *self.sample([*CHANNEL_IDS, "new1", "new2", "new3", "x" * 65], 2)
        )

    def video_id(self) -> str:
        return self.choice([*VIDEO_IDS, "fresh1", "fresh2", "x" * 65])

    def title(self) -> str:
        return " ".join(self.sample(WORDS, self.randrange(8))).title()

    def channel(self, channel_id: str) -> dict:
        playlist_id = f"list{self.randrange(14)}"
        return channel(
            channel_id,
            channel_title=self.choice(TITLES),
            published_at=self.one_of(None, at(hours=36), at(hours=-2), at(days=-900)),
            country=self.one_of(None, "", "US", "us", " US", "(all)", "a long country"),
            total_views=self.choice(SIZES),
            subscriber_count=self.choice(SIZES),
            video_count=self.choice(SIZES[:-1]),
            processed_at=self.one_of(
                at(days=-1), at(days=-1, microseconds=-1), at(minutes=150)
            ),
            title=self.one_of(None, "from a file"),
            tier_category=self.one_of(None, "stored"),
            uploads_playlist_id=self.one_of(
                None, "", playlist_id, f"\u3000{playlist_id}\t", f"a=b={playlist_id}"
            ),
        )

    def video(self, video_id: str) -> dict:
        recent_time = at(
            minutes=self.one_of(15, -30, -60, -120, -1440),
            microseconds=self.one_of(0, 0, -1),
        )
        return video(
            video_id,
            self.channel_id(),
            published_at=self.one_of(
                recent_time, at(days=-7 * self.randrange(12)), at(days=-52)
            ),
            status=self.one_of(*["active"] * 7, "deleted", "archived", "Active"),
            next_poll_at=self.one_of(
                None, NOW, NOW, at(hours=-3), at(microseconds=1), at(days=1)
            ),
            current_interval_hours=Decimal(self.one_of("0", "0.08", "0.5", "2.5")),
            title=self.one_of(None, self.title(), self.title()),
            description=self.one_of(None, "stored"),
            tags=self.one_of(None, self.choices(TAGS, k=self.randrange(7))),
            category_id=self.one_of(None, "", "2", "10"),
            duration=self.choice(DURATIONS),
        )

    def snapshots(self, videos: list[dict]) -> list[dict]:
        skewed_videos = videos * 14 + videos[:1] * 7 * len(videos)
        self.shuffle(skewed_videos)
        rows = []
        for row_id, video_row in enumerate(skewed_videos):
            age_hours = self.one_of(
                self.randrange(-1, 4), 24 * self.randrange(34), 6 * self.randrange(140)
            )
            time_at_age = video_row["published_at"] + timedelta(hours=age_hours)
            captured_at = self.one_of(
                *[time_at_age] * 5, at(hours=self.one_of(-24, 0, 1))
            )
            views = self.one_of(
                -1, 0, 1000, 10**6, *[age_hours * self.randrange(40)] * 12
            )
            rows.append(
                make_snapshot(
                    2 * row_id,
                    video_row["video_id"],
                    captured_at,
                    views,
                    like_count=row_id % 7,
                )
            )
        return rows

    def capture(self, row_id: int) -> dict:
        return {
            "id": row_id,
            "video_id": self.one_of("v0", *self.sample([*VIDEO_IDS[-12:], "gone"], 2)),
            "channel_title": "a channel",
            "title": self.one_of("a", "a", "A"),
            "description": self.one_of(None, "", "text"),
            "published_at": at(days=-9),
            "view_count": self.one_of(None, 0, 5, 9),
            "topic_categories": self.one_of(
                None, self.choices([None, "a/", "a/b", "c/b", "B"], k=3)
            ),
            "captured_at": at(hours=-6 * self.randrange(20)),
        }

    def archived(self, rows: list[dict]) -> list[dict]:
        timestamps = (at(days=-200), at(days=-200, minutes=5), NOW)
        return [
            r | {"archive_id": n, "archived_at": self.choice(timestamps)}
            for n, r in enumerate(rows)
        ]

    def responses(self) -> list[dict]:
        api_calls = [("poll", "videos", run_at) for run_at in RUNS] * 9 + [
            (job, endpoint, NOW)
            for job, endpoint, count in (
                ("extract", "channels", 15),
                ("ingest", "channels", 12),
                ("ingest", "playlistItems", 30),
                ("ingest", "videos", 12),
                ("backfill", "videos", 12),
                ("trends", "channels", 12),
                ("trends", "playlistItems", 30),
                ("trends", "videos", 20),
            )
            for _ in range(count)
        ]
        self.shuffle(api_calls)
        rows = []
        for job, endpoint, run_at in api_calls:
            requested_ids = {
                "channels": [self.channel_id() for _ in range(self.randrange(1, 7))],
                "playlistItems": [f"list{self.randrange(14)}"],
                "videos": [self.video_id() for _ in range(12)] + [None],
            }[endpoint]
            for _ in range(self.one_of(1, 1, 3)):
                row = self.answer(f"r{len(rows)}", job, endpoint, requested_ids, run_at)
                rows += [row] * self.one_of(1, 1, 1, 2)
        return rows

    def answer(
        self,
        request_id: str,
        job: str,
        endpoint: str,
        requested_ids: list,
        run_at: object,
    ) -> dict:
        if endpoint == "playlistItems":
            items = [self.entry() for _ in range(self.one_of(0, 3, 6, 6, 53))]
        else:
            returned_ids = [
                *self.choices(requested_ids, k=len(requested_ids)),
                self.video_id(),
            ]
            items = [self.item(item_id) for item_id in returned_ids] + self.one_of(
                [], [], [None, 7]
            )
        return make_response(
            request_id,
            job,
            endpoint,
            requested_ids,
            items,
            run_at=run_at,
            key_label=self.one_of(None, "", "slot 1"),
            fetched_at=run_at + timedelta(minutes=self.one_of(0, 1, 5, 6, 480)),
        ) | self.one_of(
            *[{}] * 7,
            {"body": self.choice(BROKEN_BODIES)},
            {"http_status": self.one_of(None, 500)},
            {
                "http_status": 403,
                "body": self.one_of(None, '{"reason": "QUOTAexceeded"}'),
            },
        )

    def entry(self) -> dict:
        video_ref = self.partly(videoId=self.one_of("", *[self.video_id()] * 9))
        snippet = self.partly(publishedAt=self.choice(TIME_TEXTS), resourceId=video_ref)
        return self.partly(snippet=snippet, contentDetails=video_ref)

    def item(self, item_id: str | None) -> dict:
        qualities = self.sample(["maxres", "standard", "high", "medium", "default"], 3)
        counters = (
            "viewCount",
            "likeCount",
            "commentCount",
            "subscriberCount",
            "videoCount",
        )
        return self.partly(
            id=item_id,
            snippet=self.partly(
                title=self.choice(TITLES),
                description=self.one_of(None, "", "fetched"),
                publishedAt=self.choice(TIME_TEXTS),
                country=self.one_of(None, "DE", "LK"),
                categoryId=self.one_of(None, "2", "24", "1" * 11),
                tags=self.one_of(None, [], ["a", None, "a"]),
                thumbnails={
                    q: self.one_of(None, {}, {"url": ""}, {"url": q}) for q in qualities
                },
            ),
            statistics={name: self.choice(COUNTERS) for name in counters},
            contentDetails=self.partly(
                duration=self.choice(DURATIONS),
                licensedContent=True,
                relatedPlaylists={"uploads": f"list{self.randrange(16)}"},
            ),
            status=self.partly(embeddable=False, privacyStatus="public"),
        )

    def message(self, message_id: int) -> dict:
        delay_minutes = self.one_of(0, 0, 0, 5, 10, 11, 90)
        row = message(
            message_id,
            self.channel_id(),
            at(minutes=message_id // 2 - delay_minutes),
            published_at=self.choice(TIME_TEXTS),
            country=self.one_of(None, "DE", "LK"),
            subscriber_count=self.one_of(None, "5", 1.5, *SIZES),
            video_count=self.one_of(2**31, 2**63, *range(9)),
        )
        value = row["message_value"]
        malformed = (
            None,
            b"\xff" + value,
            value[:-1],
            value + b"}",
            b"[" + value + b"]",
            b"null",
        )
        empty_id_value = json.dumps(
            {"channel_id": "", "processed_at": NOW.isoformat()}
        ).encode()
        return row | {
            "message_value": self.one_of(*malformed, empty_id_value, *[value] * 60)
        }

    def csv_line(self, line_id: int) -> dict:
        fields = [
            self.one_of("", *[self.channel_id()] * 9),
            self.one_of(
                "", " padded ", '"a, ""b""\nc"', '""', "back\\", "x" * 255, "x" * 256
            ),
            self.one_of("", " ", "LK", "Unknown"),
            self.one_of(
                "", " 7 ", "+7", "-5", "12.0", '"1,200"', "9" * 19, *["1000"] * 9
            ),
            self.one_of("", "20000000000", "5"),
            self.one_of("", "list1", "https://v.example/?list=list2"),
            "extra",
        ]
        text = (
            ",".join(fields[: self.one_of(5, 7, *[6] * 12)]) if line_id % 40 else HEADER
        )
        return {
            "line_id": line_id,
            "file_name": f"file{line_id // 40}.csv",
            "csv_text": text,
        }

    def watch_list(self, list_id: int) -> dict:
        channel_ids = [
            self.one_of("", " ", *CHANNEL_IDS[-14:], "new1") for _ in range(list_id)
        ]
        return {
            "list_id": -list_id,
            "channel_ids": ",".join(channel_ids) if list_id != 1 else None,
        }

    def planned_upload(self, request_id: str) -> dict:
        return {
            "request_id": request_id,
            "title": self.title(),
            "thumbnail_url": "not a link",
            "scheduled_upload_time": at(hours=self.randrange(3)),
        }
