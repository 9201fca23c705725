"""A sample paragraph about a lake in many languages, and a per-script gibberish generator."""

import random

PASSAGES = {
    "en": "In summer the sun warms the upper layer of the lake, while the deep water stays cold. "
    "When autumn comes, the wind mixes the layers and oxygen reaches the bottom again.",
    "fi": "Kesällä aurinko lämmittää järven pintakerrosta, mutta syvä vesi pysyy kylmänä. "
    "Syksyn tullen tuuli sekoittaa kerrokset ja happea pääsee jälleen pohjaan asti.",
    "vi": "Vào mùa hè, mặt trời làm ấm lớp nước phía trên của hồ, trong khi nước sâu vẫn lạnh. "
    "Khi mùa thu đến, gió trộn các lớp nước và ôxy lại xuống được tới đáy.",
    "ru": "Летом солнце прогревает верхний слой озера, а глубокая вода остаётся холодной. "
    "Когда приходит осень, ветер перемешивает слои, и кислород снова достигает дна.",
    "kk": "Жазда күн көлдің жоғарғы қабатын жылытады, ал терең су суық күйінде қалады. "
    "Күз келгенде жел қабаттарды араластырып, оттегі қайтадан түбіне жетеді.",
    "el": "Το καλοκαίρι ο ήλιος ζεσταίνει το ανώτερο στρώμα της λίμνης, ενώ το βαθύ νερό μένει "
    "κρύο. Το φθινόπωρο ο άνεμος ανακατεύει τα στρώματα και το οξυγόνο φτάνει ξανά στον πυθμένα.",
    "hy": "Ամռանը արևը տաքացնում է լճի վերին շերտը, իսկ խոր ջուրը մնում է սառը։ "
    "Երբ գալիս է աշունը, քամին խառնում է շերտերը, և թթվածինը կրկին հասնում է հատակին։",
    "ka": "ზაფხულში მზე ათბობს ტბის ზედა ფენას, ხოლო ღრმა წყალი ცივი რჩება. "
    "როდესაც შემოდგომა მოდის, ქარი ურევს ფენებს და ჟანგბადი ისევ აღწევს ფსკერამდე.",
    "he": "בקיץ השמש מחממת את השכבה העליונה של האגם, בעוד המים העמוקים נשארים קרים. "
    "כשמגיע הסתיו, הרוח מערבבת את השכבות והחמצן מגיע שוב אל הקרקעית.",
    "ar": "في الصيف تدفئ الشمس الطبقة العليا من البحيرة، بينما تبقى المياه العميقة باردة. "
    "وعندما يأتي الخريف تخلط الرياح الطبقات ويصل الأكسجين إلى القاع من جديد.",
    "hi": "गर्मियों में सूरज झील की ऊपरी परत को गर्म करता है, जबकि गहरा पानी ठंडा रहता है। "
    "जब शरद ऋतु आती है, तो हवा परतों को मिला देती है और ऑक्सीजन फिर से तल तक पहुँचती है।",
    "ta": "கோடையில் சூரியன் ஏரியின் மேல் அடுக்கை சூடாக்குகிறது, ஆனால் ஆழமான நீர் "
    "குளிராகவே இருக்கிறது. இலையுதிர் காலம் வரும்போது காற்று அடுக்குகளை கலக்கிறது.",
    "pa": "ਗਰਮੀਆਂ ਵਿੱਚ ਸੂਰਜ ਝੀਲ ਦੀ ਉੱਪਰਲੀ ਪਰਤ ਨੂੰ ਗਰਮ ਕਰਦਾ ਹੈ, ਜਦਕਿ ਡੂੰਘਾ ਪਾਣੀ ਠੰਢਾ ਰਹਿੰਦਾ ਹੈ। "
    "ਜਦੋਂ ਪਤਝੜ ਆਉਂਦੀ ਹੈ ਤਾਂ ਹਵਾ ਪਰਤਾਂ ਨੂੰ ਮਿਲਾ ਦਿੰਦੀ ਹੈ।",
    "th": "ในฤดูร้อน ดวงอาทิตย์ทำให้น้ำชั้นบน ของทะเลสาบอุ่นขึ้น ขณะที่น้ำลึก ยังคงเย็นอยู่ "
    "เมื่อถึงฤดูใบไม้ร่วง ลมจะผสมชั้นน้ำ เข้าด้วยกัน และออกซิเจน ก็ลงไปถึงก้นทะเลสาบ อีกครั้ง",
    "ja": "夏には 太陽が 湖の 表面を 温めますが、 深い 水は 冷たい ままです。 "
    "秋に なると 風が 水を かき混ぜ、 酸素が 再び 底まで 届きます。",
    "zh": "夏天， 太阳 使湖泊的 上层水 变暖， 而深处的水 仍然很冷。 "
    "秋天到来时， 风把 各层的水 混合在一起， 氧气 又能到达 湖底。",
    "ko": "여름에는 태양이 호수의 위쪽 층을 데우지만 깊은 물은 차갑게 남아 있습니다. "
    "가을이 오면 바람이 층을 섞고 산소가 다시 바닥까지 도달합니다.",
    "am": "በበጋ ወቅት ፀሐይ የሐይቁን የላይኛው ክፍል ታሞቃለች፣ ጥልቁ ውሃ ግን ቀዝቃዛ ሆኖ ይቆያል። "
    "መኸር ሲመጣ ነፋሱ ውሃውን ያቀላቅላል እና ኦክስጅን እንደገና ወደ ታች ይደርሳል።",
}

# First and last character of each alphabet's code point range.
ALPHABETS = {
    "digits": "09",
    "Latin": "az",
    "Cyrillic": "ая",
    "Greek": "αω",
    "Armenian": "աֆ",
    "Georgian": "აჰ",
    "Hebrew": "את",
    "Arabic": "بغ",
    "Devanagari": "कह",
    "Thai": "กฮ",
    "Kana": "ぁん",
    "Han": "一龥",
    "rare Han": "\U00020000\U0002a6d6",
    "Hangul": "가힣",
    "Ethiopic": "ሀቆ",
    "Yi": "ꀀꒌ",
    "Runic": "ᚠᛪ",
}


def make_gibberish(alphabet, seed, n_words=120):
    """Generate ``n_words`` words of random characters from the given alphabet."""
    rng, (first, last) = random.Random(seed), map(ord, ALPHABETS[alphabet])
    lengths = (rng.randint(2, 7) for _ in range(n_words))
    return " ".join(
        "".join(chr(rng.randint(first, last)) for _ in range(n)) for n in lengths
    )
